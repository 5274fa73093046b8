WITH RECURSIVE
persons AS (
    SELECT
        cnpj_cpf_socio, nome_socio, list(cnpj_basico) AS roots,
        regexp_replace(translate(upper(nome_socio), 'ÁÉÍÓÚÂÊÔÃÕÇ', 'AEIOUAEOAOC'), '[^A-Z]', '', 'g')
            AS folded
    FROM partnerships
    GROUP BY 1, 2
),
alike AS (
    SELECT cnpj_cpf_socio, a.nome_socio, b.nome_socio AS variant
    FROM persons a
    JOIN persons b USING (cnpj_cpf_socio)
    WHERE levenshtein(a.folded, b.folded) <= 2
),
chained AS (
    SELECT * FROM alike
    UNION
    SELECT c.cnpj_cpf_socio, c.nome_socio, a.variant
    FROM chained c
    JOIN alike a ON a.cnpj_cpf_socio = c.cnpj_cpf_socio AND a.nome_socio = c.variant
)
SELECT
    c.cnpj_cpf_socio, c.nome_socio,
    first(variant ORDER BY len(roots) DESC, variant) AS canonical_name,
    count(*) AS variants,
    list_unique(flatten(list(roots)))::BIGINT AS companies
FROM chained c
JOIN persons p ON p.cnpj_cpf_socio = c.cnpj_cpf_socio AND p.nome_socio = variant
GROUP BY 1, 2
