SELECT
    cliente_id, entrega_id, cnpj, situacao_cadastral,
    count(*) AS lookups,
    first(requisicao_id ORDER BY momento DESC, requisicao_id DESC) AS last_requisicao_id
FROM id_lookups
JOIN establishment_states USING (cnpj)
WHERE cliente_id IS NOT NULL
    AND situacao_cadastral IN ('03', '04', '08')
    AND recebido_em > momento
    AND recebido_em <= momento + INTERVAL 720 HOUR
GROUP BY ALL
