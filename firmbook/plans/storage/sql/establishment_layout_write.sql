SELECT inicio_mes, len(ids) AS row_count, cities, ids[1] AS first_cnpj, ids[-1] AS last_cnpj
FROM (
    SELECT
        coalesce(strftime(data_inicio, '%Y%m')::INT, 197001) AS inicio_mes,
        count(DISTINCT municipio) AS cities,
        list(cnpj ORDER BY uf NULLS FIRST, municipio NULLS FIRST, cnae_fiscal NULLS FIRST, cnpj) AS ids
    FROM load_establishments
    GROUP BY 1
)
