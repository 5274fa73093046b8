WITH points(cnpj, kind, contact) AS (
    SELECT cnpj, 'address', cep || '-' || numero FROM load_establishments WHERE numero SIMILAR TO '\d+'
    UNION SELECT cnpj, 'phone', ddd_1 || '-' || telefone_1 FROM load_establishments
    UNION SELECT cnpj, 'phone', ddd_2 || '-' || telefone_2 FROM load_establishments
    UNION SELECT cnpj, 'email', lower(email) FROM load_establishments
)
SELECT
    kind, contact,
    count(DISTINCT cnpj_basico) AS companies,
    count(*) AS establishments,
    count(*) FILTER (situacao_cadastral = '02') AS active,
    min(cnpj_basico) AS first_root
FROM points
JOIN load_establishments USING (cnpj)
WHERE contact IS NOT NULL
GROUP BY ALL
HAVING companies >= 3
