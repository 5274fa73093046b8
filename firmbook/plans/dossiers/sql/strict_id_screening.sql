WITH typed AS (
    SELECT DISTINCT requisicao_id, cliente_id,
        translate(regexp_replace(chave, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), './-', '') AS bare
    FROM requisicoes
    WHERE rota = 'cnpj'
), asked AS (
    SELECT cliente_id, if(bare SIMILAR TO '[0-9]{14}', bare, NULL) AS cnpj, count(*) AS requests
    FROM typed
    GROUP BY ALL
), alternatives AS (
    SELECT cnpj_basico AS root, min(cnpj) AS alternative
    FROM load_establishments
    WHERE situacao_cadastral = '02'
    GROUP BY ALL
)
SELECT
    cliente_id, cnpj, requests,
    CASE WHEN cnpj IS NULL THEN 'malformed' WHEN cnpj_basico IS NULL THEN 'unknown'
        WHEN situacao_cadastral = '02' THEN 'active' ELSE 'not_active' END AS verdict,
    situacao_cadastral, data_situacao, razao_social,
    if(verdict IN ('unknown', 'not_active'), alternative, NULL) AS alternative_cnpj
FROM asked
LEFT JOIN load_establishments USING (cnpj)
LEFT JOIN load_companies USING (cnpj_basico)
LEFT JOIN alternatives ON root = cnpj[:8]
