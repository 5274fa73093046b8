SELECT tabela, lpad(codigo, code_width, '0') AS codigo, max(descricao) AS descricao
FROM (
    SELECT tabela, nullif(regexp_replace(
        COLUMNS(* EXCLUDE tabela), '^[\0\s\v\x85\pZ]+|[\0\s\v\x85\pZ]+$|\0', '', 'g'
    ), '')
    FROM dominios
)
JOIN registry_tables USING (tabela)
WHERE codigo IS NOT NULL AND code_width IS NOT NULL
GROUP BY 1, 2
