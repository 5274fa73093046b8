WITH amounts AS (
    SELECT
        lpad(nullif(trimmed_cnpj_basico, ''), 8, '0') AS cnpj_basico,
        capital_social AS capital_raw,
        try_cast(
            try_cast(translate(trimmed_capital_social, ',_', '.x') AS DECIMAL(20, 2)) * 100 AS BIGINT
        ) AS exact_cents
    FROM (
        SELECT capital_social, regexp_replace(
            COLUMNS(*), '^[\0\s\v\x85\pZ]+|[\0\s\v\x85\pZ]+$|\0', '', 'g'
        ) AS "trimmed_\0"
        FROM empresas
    )
)
SELECT
    cnpj_basico,
    capital_raw,
    greatest(exact_cents, 0) AS cents,
    coalesce(exact_cents >= 0, false) AS readable,
    if(exact_cents > 0, exact_cents::DECIMAL(20, 0) * 0.01, NULL)::DECIMAL(20, 2) AS shown
FROM amounts
