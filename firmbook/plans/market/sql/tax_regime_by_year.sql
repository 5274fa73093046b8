WITH memberships(cnpj_basico, regime, since, until) AS (
    SELECT cnpj_basico, 'simples', data_opcao_simples, data_exclusao_simples FROM load_tax_options
    UNION ALL SELECT cnpj_basico, 'mei', data_opcao_mei, data_exclusao_mei FROM load_tax_options
)
SELECT
    regime, uf, y::INT AS calendar_year,
    count(*) FILTER (year(since) = y) AS entered,
    count(*) FILTER (year(until) = y) AS exited,
    count(*) FILTER (year(since) <= y AND (until IS NULL OR year(until) > y)) AS members
FROM memberships
LEFT JOIN head_offices USING (cnpj_basico), range(2007, 2025) years(y)
WHERE since IS NOT NULL AND (until IS NULL OR until >= since)
GROUP BY 1, 2, 3
HAVING entered + exited + members > 0
