SELECT
    municipio,
    row_number() OVER (PARTITION BY municipio ORDER BY capital_social DESC, cnpj_basico)::INT AS place,
    cnpj_basico, razao_social, capital_social,
    count(*) AS establishments,
    capital_social / sum(capital_social) OVER (PARTITION BY municipio) AS capital_share
FROM load_establishments
JOIN load_companies USING (cnpj_basico)
WHERE situacao_cadastral = '02' AND municipio IS NOT NULL AND capital_social > 0
GROUP BY municipio, cnpj_basico, razao_social, capital_social
QUALIFY place <= 10
