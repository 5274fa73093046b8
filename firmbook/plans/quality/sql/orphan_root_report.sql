WITH roots AS (
    SELECT cnpj_basico FROM load_companies
    UNION SELECT cnpj_basico FROM load_establishments
    UNION SELECT cnpj_basico FROM load_partners
    UNION SELECT cnpj_basico FROM load_tax_options
),
counted AS (
    SELECT
        cnpj_basico,
        cnpj_basico IN (SELECT cnpj_basico FROM load_companies) AS has_company,
        cnpj_basico IN (SELECT cnpj_basico FROM load_tax_options) AS has_tax_row,
        count(cnpj) AS establishments,
        count(*) FILTER (matriz_filial = '1') AS head_offices,
        (SELECT count(*) FROM load_partners p WHERE p.cnpj_basico = roots.cnpj_basico) AS partners
    FROM roots
    LEFT JOIN load_establishments USING (cnpj_basico)
    GROUP BY cnpj_basico
)
SELECT
    cnpj_basico,
    CASE
        WHEN NOT has_company THEN 'no_company'
        WHEN establishments = 0 THEN 'no_establishment'
        WHEN head_offices = 0 THEN 'no_head_office'
        WHEN head_offices > 1 THEN 'several_head_offices'
    END AS problem,
    * EXCLUDE (cnpj_basico)
FROM counted
WHERE problem IS NOT NULL
