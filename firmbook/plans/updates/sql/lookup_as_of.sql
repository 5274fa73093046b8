SELECT
    requisicao_id,
    r.cnpj,
    s.cnpj IS NOT NULL AS known_then,
    entrega_id,
    s.situacao_cadastral AS status_then,
    n.situacao_cadastral AS status_now,
    status_then IS DISTINCT FROM status_now AS changed
FROM id_lookups r
LEFT JOIN establishment_states s ON s.cnpj = r.cnpj AND coalesce(recebido_em <= momento, true)
LEFT JOIN establishment_upsert n ON n.cnpj = r.cnpj
WHERE r.cnpj IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY requisicao_id ORDER BY s.referencia DESC NULLS LAST, entrega_id DESC
) = 1
