-- Raw establishments and later deliveries together; only the latter have an entrega_id.
SELECT
    entrega_id, referencia, recebido_em,
    nullif(regexp_replace(
        COLUMNS(* EXCLUDE (entrega_id, referencia, recebido_em)),
        '^[\0\s\v\x85\pZ]+|[\0\s\v\x85\pZ]+$|\0', '', 'g'
    ), '')
FROM (FROM estabelecimentos UNION ALL BY NAME FROM atualizacoes)
