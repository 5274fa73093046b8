SELECT
    cnpj_cpf_socio, nome_socio,
    count(*) AS companies,
    list(cnpj_basico ORDER BY cnpj_basico) AS roots,
    count(*) FILTER (
        cnpj_basico IN (SELECT cnpj_basico FROM load_establishments WHERE situacao_cadastral = '02')
    ) AS active_companies,
    coalesce(sum(capital_social), 0)::DECIMAL(38, 2) AS capital_total,
    min(first_entry) AS first_entry,
    max(last_entry) AS last_entry
FROM partnerships
LEFT JOIN load_companies USING (cnpj_basico)
GROUP BY cnpj_cpf_socio, nome_socio
