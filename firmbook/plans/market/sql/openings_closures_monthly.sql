WITH changes AS (
    SELECT uf, date_trunc('month', data_inicio)::DATE AS month_start, true AS opens
    FROM load_establishments
    WHERE data_inicio IS NOT NULL
    UNION ALL
    SELECT uf, date_trunc('month', data_situacao)::DATE, false
    FROM load_establishments
    WHERE situacao_cadastral = '08' AND data_situacao >= data_inicio
),
months AS (
    SELECT uf, unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
        AS month_start
    FROM changes
    WHERE uf IS NOT NULL
    GROUP BY uf
)
SELECT
    uf, month_start,
    count(*) FILTER (opens) AS opened,
    count(*) FILTER (NOT opens) AS closed,
    (sum(opened - closed) OVER (PARTITION BY uf ORDER BY month_start))::BIGINT AS stock,
    (sum(opened) OVER (PARTITION BY uf ORDER BY month_start ROWS 11 PRECEDING))::BIGINT AS opened_12m
FROM months
LEFT JOIN changes USING (uf, month_start)
GROUP BY uf, month_start
