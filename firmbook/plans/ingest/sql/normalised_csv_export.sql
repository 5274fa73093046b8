SELECT caminho, linha, tabela, string_agg(
    if(regexp_matches(field, '[;"\r\n]'), '"' || replace(field, '"', '""') || '"', field), ';'
    ORDER BY place
) AS record_text
FROM normalised_fields
GROUP BY ALL
