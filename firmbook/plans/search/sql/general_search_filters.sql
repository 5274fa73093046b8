-- Each valid general search with the filter values that apply; ignored ones are null.
SELECT
    busca_id, page, page_size, skipped,
    try_cast(nullif(capital_social_max, '') AS DOUBLE) AS capital_social_max,
    try_cast(nullif(capital_social_min, '') AS DOUBLE) AS capital_social_min,
    if(cnae_fiscal SIMILAR TO '\d{7}', cnae_fiscal, NULL) AS cnae_fiscal,
    if(cnae_secundario SIMILAR TO '\d{7}', cnae_secundario, NULL) AS cnae_secundario,
    if(matriz_filial IN ('1', '2'), matriz_filial, NULL) AS matriz_filial,
    nullif(municipio, '') AS municipio,
    nullif(natureza_juridica, '') AS natureza_juridica,
    if(upper(opcao_mei) IN ('S', 'N'), upper(opcao_mei), NULL) AS opcao_mei,
    if(upper(opcao_simples) IN ('S', 'N'), upper(opcao_simples), NULL) AS opcao_simples,
    if(porte IN ('00', '01', '03', '05'), porte, NULL) AS porte,
    if(qtd_socios_max SIMILAR TO '[+-]?\d+', qtd_socios_max, NULL)::DOUBLE AS qtd_socios_max,
    if(qtd_socios_min SIMILAR TO '[+-]?\d+', qtd_socios_min, NULL)::DOUBLE AS qtd_socios_min,
    if(length(situacao_cadastral) = 1, '0', '') || nullif(situacao_cadastral, '')
        AS situacao_cadastral,
    if(length(uf) = 2, upper(uf), NULL) AS uf
FROM (
    SELECT busca_id, page, page_size, skipped, regexp_replace(
        COLUMNS(* EXCLUDE (busca_id, page, page_size, skipped)),
        '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'
    )
    FROM valid_searches
    WHERE rota = 'geral'
)
