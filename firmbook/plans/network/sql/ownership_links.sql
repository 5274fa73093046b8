SELECT DISTINCT cnpj_basico AS owned, cnpj_cpf_socio[:8] AS holder
FROM load_partners
WHERE identificador_socio = '1' AND cnpj_cpf_socio SIMILAR TO '\d{14}' AND owned <> holder
