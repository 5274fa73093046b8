WITH latest AS (
    SELECT * FROM monthly_states
    QUALIFY row_number() OVER (PARTITION BY cnpj ORDER BY referencia DESC NULLS LAST) = 1
),
differing AS (SELECT * EXCLUDE (referencia) FROM latest EXCEPT SELECT * FROM load_establishments)
SELECT *, CASE
    WHEN cnpj NOT IN (SELECT cnpj FROM load_establishments) THEN 'inserted'
    WHEN cnpj IN (SELECT cnpj FROM differing) THEN 'updated'
    ELSE 'unchanged'
END AS outcome
FROM latest
