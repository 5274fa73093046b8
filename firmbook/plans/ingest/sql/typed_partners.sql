SELECT * REPLACE (
    lpad(cnpj_basico, 8, '0') AS cnpj_basico,
    identificador_socio[1] AS identificador_socio,
    lpad(qualificacao_socio, 2, '0') AS qualificacao_socio,
    try_strptime(
        regexp_extract(data_entrada_sociedade, '^(19\d\d|20\d\d|2100)(\d{4}|-\d\d-\d\d)$'),
        ['%Y%m%d', '%Y-%m-%d']
    )::DATE AS data_entrada_sociedade,
    lpad(pais, 3, '0') AS pais,
    representante_legal[1] AS representante_legal,
    lpad(qualificacao_representante, 2, '0') AS qualificacao_representante,
    faixa_etaria[1] AS faixa_etaria
)
FROM partner_texts
