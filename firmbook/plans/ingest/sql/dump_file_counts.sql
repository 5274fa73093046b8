SELECT
    caminho, tabela,
    count(fields) AS records,
    count(*) FILTER (len(fields) BETWEEN field_count AND floor(field_count * 1.1)) AS valid_records,
    count(*) FILTER (len(fields) = field_count) AS ok,
    count(*) FILTER (len(fields) < field_count) AS too_few,
    count(*) FILTER (len(fields) > field_count) AS too_many,
    min(linha) FILTER (len(fields) <> field_count) AS first_bad_line
FROM dump_file_routing
JOIN registry_tables USING (tabela)
LEFT JOIN dump_record_scan USING (caminho, tabela)
WHERE decision = 'load'
GROUP BY ALL
