SELECT * EXCLUDE (shown), if(length(shown) > 100, shown[:100] || '...', shown) AS preview
FROM (
    SELECT
        caminho, linha, tabela,
        row_number() OVER (PARTITION BY caminho ORDER BY linha) AS record_number,
        field_count AS fields_expected,
        len(fields)::INT AS fields_found,
        array_to_string(fields[:3], ';') AS shown
    FROM dump_record_scan
    JOIN registry_tables USING (tabela)
)
WHERE fields_found <> fields_expected
QUALIFY row_number() OVER (PARTITION BY caminho ORDER BY linha) <= 5
