SELECT
    *,
    if(records = 0, 0, 100 * (too_few + too_many) / records) AS malformed_pct,
    if(
        scope = 'file' AND ok < records,
        row_number() OVER (PARTITION BY scope ORDER BY ok - records, name),
        NULL
    )::INT AS worst_rank
FROM (
    SELECT
        ['file', 'table', NULL, 'all'][grouping(tabela, caminho) + 1] AS scope,
        coalesce(caminho, tabela, 'all') AS name,
        tabela,
        coalesce(sum(COLUMNS(['records', 'ok', 'too_few', 'too_many'])), 0)::BIGINT
    FROM dump_file_counts
    GROUP BY ROLLUP (tabela, caminho)
)
