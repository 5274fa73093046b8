SELECT cnpj_basico || cnpj_ordem || cnpj_dv AS cnpj, *
FROM (
    SELECT * EXCLUDE (day_situacao, day_inicio, day_situacao_especial) REPLACE (
        lpad(cnpj_basico, 8, '0') AS cnpj_basico,
        lpad(cnpj_ordem, 4, '0') AS cnpj_ordem,
        lpad(cnpj_dv, 2, '0') AS cnpj_dv,
        lpad(matriz_filial, 1, '0') AS matriz_filial,
        lpad(situacao_cadastral, 2, '0') AS situacao_cadastral,
        day_situacao AS data_situacao,
        lpad(motivo_situacao, 2, '0') AS motivo_situacao,
        lpad(pais, 3, '0') AS pais,
        day_inicio AS data_inicio,
        lpad(cnae_fiscal, 7, '0') AS cnae_fiscal,
        lpad(cep, 8, '0') AS cep,
        lpad(uf, 2, '0') AS uf,
        lpad(municipio, 4, '0') AS municipio,
        lpad(ddd_1, 2, '0') AS ddd_1,
        lpad(ddd_2, 2, '0') AS ddd_2,
        lpad(ddd_fax, 2, '0') AS ddd_fax,
        day_situacao_especial AS data_situacao_especial
    )
    FROM (
        SELECT *, try_strptime(
            regexp_extract(COLUMNS('^data_(.*)'), '^(19\d\d|20\d\d|2100)(\d{4}|-\d\d-\d\d)$'),
            ['%Y%m%d', '%Y-%m-%d']
        )::DATE AS "day_\1"
        FROM establishment_texts
    )
)
