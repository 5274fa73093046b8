SELECT
    year(data_inicio)::INT AS cohort_year,
    porte,
    later::INT AS years_later,
    count(*) AS cohort_size,
    count(*) FILTER (
        situacao_cadastral IS DISTINCT FROM '08' OR year(data_situacao) > year(data_inicio) + later
    ) AS survivors,
    survivors / cohort_size AS survival
FROM load_establishments
LEFT JOIN load_companies USING (cnpj_basico)
JOIN range(1, 11) steps(later) ON year(data_inicio) + later <= 2024
WHERE situacao_cadastral IS DISTINCT FROM '08' OR data_situacao >= data_inicio
GROUP BY 1, 2, 3
