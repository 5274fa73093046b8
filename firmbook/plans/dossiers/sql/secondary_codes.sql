SELECT cnpj, step, regexp_replace(piece, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS codigo
FROM (
    SELECT cnpj, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS step
    FROM (SELECT cnpj, string_split(cnae_fiscal_secundaria, ',') AS pieces FROM load_establishments)
)
WHERE length(codigo) = 7
