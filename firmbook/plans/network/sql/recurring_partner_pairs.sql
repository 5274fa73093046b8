WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY cnpj_cpf_socio, nome_socio) AS companies FROM partnerships
)
SELECT
    a.cnpj_cpf_socio AS document_a, a.nome_socio AS name_a,
    b.cnpj_cpf_socio AS document_b, b.nome_socio AS name_b,
    count(*) AS shared_companies,
    min(cnpj_basico) AS first_root,
    count(*) / (max(a.companies + b.companies) - count(*)) AS overlap
FROM held a
JOIN held b USING (cnpj_basico)
WHERE (a.cnpj_cpf_socio, a.nome_socio) < (b.cnpj_cpf_socio, b.nome_socio)
GROUP BY 1, 2, 3, 4
HAVING count(*) >= 2
