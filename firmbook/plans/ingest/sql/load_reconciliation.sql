WITH record_keys AS (
    SELECT tabela, if(
        tabela = 'estabelecimentos',
        lpad(texts[1], 8, '0') || lpad(texts[2], 4, '0') || lpad(texts[3], 2, '0'),
        lpad(texts[1], coalesce(code_width, 8), '0')
    ) AS row_key
    FROM (
        SELECT tabela, [
            nullif(regexp_replace(field, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '')
            FOR field IN fields
        ] AS texts
        FROM dump_record_scan
    )
    JOIN registry_tables USING (tabela)
),
counted AS (
    SELECT
        t.tabela,
        count(caminho) AS files,
        coalesce(sum(lines), 0)::BIGINT AS physical_lines,
        coalesce(sum(records), 0)::BIGINT AS records,
        coalesce(sum(valid_records), 0)::BIGINT AS valid_records
    FROM registry_tables t
    LEFT JOIN dump_file_counts USING (tabela)
    LEFT JOIN (SELECT caminho, count(*) AS lines FROM arquivos GROUP BY 1) USING (caminho)
    GROUP BY 1
),
kept AS (
    SELECT tabela, if(tabela = 'socios', count(row_key), count(DISTINCT row_key)) AS stored
    FROM registry_tables
    LEFT JOIN record_keys USING (tabela)
    GROUP BY 1
)
SELECT *, records - stored AS difference, if(records = stored, 'OK', 'DIVERGENTE') AS status
FROM counted
JOIN kept USING (tabela)
