SELECT
    cnpj_cpf_socio, nome_socio, cnpj_basico,
    min(data_entrada_sociedade) AS first_entry, max(data_entrada_sociedade) AS last_entry
FROM load_partners
WHERE identificador_socio = '2' AND cnpj_cpf_socio IS NOT NULL AND nome_socio IS NOT NULL
GROUP BY ALL
