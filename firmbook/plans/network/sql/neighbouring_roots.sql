SELECT owned AS here, holder AS there FROM ownership_links
UNION SELECT holder, owned FROM ownership_links
UNION
SELECT a.cnpj_basico, b.cnpj_basico
FROM partnerships a
JOIN partnerships b USING (cnpj_cpf_socio, nome_socio)
