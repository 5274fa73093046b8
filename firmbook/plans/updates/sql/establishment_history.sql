SELECT
    cnpj,
    (row_number() OVER in_time)::INT AS version_number,
    referencia AS valid_from,
    lead(referencia) OVER in_time AS valid_to,
    situacao_cadastral, cnae_fiscal, municipio
FROM (
    SELECT *, [situacao_cadastral, cnae_fiscal, municipio] AS tracked
    FROM monthly_states
    QUALIFY lag(tracked) OVER (PARTITION BY cnpj ORDER BY referencia NULLS FIRST)
        IS DISTINCT FROM tracked
)
WINDOW in_time AS (PARTITION BY cnpj ORDER BY referencia NULLS FIRST)
