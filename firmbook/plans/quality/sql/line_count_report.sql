SELECT
    tabela,
    coalesce(sum(valid_records), 0)::BIGINT AS valid_records,
    coalesce(sum(records - valid_records), 0)::BIGINT AS problem_records,
    coalesce(list(
        struct_pack(caminho, valid_records, problem_records := records - valid_records)
        ORDER BY caminho
    ) FILTER (caminho IS NOT NULL), []) AS files
FROM registry_tables
LEFT JOIN dump_file_counts USING (tabela)
GROUP BY tabela
