SELECT
    caminho, tabela,
    count(*) AS staged,
    count(*) FILTER (len(fields) < field_count) AS short_records,
    count(*) FILTER (len(fields) > field_count) AS long_records,
    sum(length(array_to_string(fields[:field_count], '')))::BIGINT AS characters
FROM dump_record_scan
JOIN registry_tables USING (tabela)
GROUP BY ALL
