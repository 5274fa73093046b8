WITH texts AS (
    SELECT referencia, COLUMNS(* EXCLUDE (referencia, cnpj_basico, cnpj_ordem, cnpj_dv))::VARCHAR
    FROM monthly_states
)
SELECT cnpj, referencia, column_name, lag(new_value) OVER in_time AS old_value, new_value
FROM texts
UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (COLUMNS(* EXCLUDE (cnpj, referencia))))
WINDOW in_time AS (PARTITION BY cnpj, column_name ORDER BY referencia NULLS FIRST)
QUALIFY row_number() OVER in_time > 1 AND old_value IS DISTINCT FROM new_value
UNION ALL
SELECT cnpj, min(referencia), 'cnpj', NULL, cnpj
FROM monthly_states
GROUP BY cnpj
HAVING count(referencia) = count(*)
