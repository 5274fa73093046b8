SELECT * EXCLUDE (amount) REPLACE (
    lpad(cnpj_basico, 8, '0') AS cnpj_basico,
    lpad(natureza_juridica, 4, '0') AS natureza_juridica,
    lpad(qualificacao_do_responsavel, 2, '0') AS qualificacao_do_responsavel,
    if(amount >= 0 AND NOT contains(capital_social, '_'), amount, NULL) AS capital_social,
    lpad(porte, 2, '0') AS porte
)
FROM (
    SELECT *, try_cast(replace(capital_social, ',', '.') AS DECIMAL(20, 2)) AS amount
    FROM company_texts
)
