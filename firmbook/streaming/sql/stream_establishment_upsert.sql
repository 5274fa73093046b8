SELECT
    cnpj, entrega_id, referencia, situacao_cadastral, cnae_fiscal, municipio,
    count(*) OVER (PARTITION BY cnpj) AS deliveries,
    cnpj NOT IN (SELECT cnpj FROM load_establishments) AS is_new
FROM establishment_states
WHERE entrega_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cnpj ORDER BY referencia DESC, entrega_id DESC) = 1
