SELECT * EXCLUDE (entrega_id, recebido_em)
FROM establishment_states
QUALIFY row_number() OVER (PARTITION BY cnpj, referencia ORDER BY entrega_id DESC) = 1
