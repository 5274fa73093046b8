-- The lines of the loaded files as Latin-1 and, where they are valid, as UTF-8.
SELECT
    caminho, tabela, linha,
    try(decode(bytes)) AS as_utf8,
    array_to_string(
        [chr(('0x' || pair)::INT) FOR pair IN regexp_extract_all(hex(bytes), '..')], ''
    ) AS as_latin1
FROM (SELECT *, coalesce(conteudo, ''::BLOB) AS bytes FROM arquivos)
JOIN dump_file_routing USING (caminho)
WHERE decision = 'load'
