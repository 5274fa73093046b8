SELECT DISTINCT ON (cnpj) * EXCLUDE (entrega_id, referencia, recebido_em)
FROM typed_establishments
WHERE cnpj IS NOT NULL AND entrega_id IS NULL
ORDER BY ALL DESC NULLS LAST
