SELECT
    cnpj_basico,
    count(*) AS establishments,
    count(*) FILTER (situacao_cadastral = '02') AS active,
    min(cnpj) FILTER (matriz_filial = '1') AS head_cnpj,
    list_sort(list_distinct(list(uf))) AS states,
    count(DISTINCT municipio) AS cities,
    any_value(municipio ORDER BY in_city DESC, municipio) AS main_city,
    min(data_inicio) AS first_opened,
    max(data_inicio) AS last_opened,
    max(pause)::INT AS longest_pause_days
FROM (
    SELECT
        *,
        count(*) OVER (PARTITION BY cnpj_basico, municipio) AS in_city,
        data_inicio - lag(data_inicio) OVER (PARTITION BY cnpj_basico ORDER BY data_inicio) AS pause
    FROM load_establishments
)
GROUP BY cnpj_basico
HAVING count(*) >= 2
