SELECT
    depth, uf, municipio, division,
    sum(establishments)::BIGINT AS establishments,
    count(*) AS companies,
    coalesce(sum(capital_social), 0)::DECIMAL(38, 2) AS capital_total
FROM (
    SELECT
        cnpj_basico,
        level::INT AS depth,
        if(level >= 1, uf, NULL) AS uf,
        if(level >= 2, municipio, NULL) AS municipio,
        if(level >= 3, cnae_fiscal[:2], NULL) AS division,
        count(*) AS establishments
    FROM load_establishments, range(4) levels(level)
    WHERE situacao_cadastral = '02'
    GROUP BY 1, 2, 3, 4, 5
)
LEFT JOIN load_companies USING (cnpj_basico)
GROUP BY ALL
