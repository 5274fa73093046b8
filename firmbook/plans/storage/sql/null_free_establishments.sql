WITH texts AS (
    SELECT
        coalesce(regexp_replace(COLUMNS(*), '^[\0\s\v\x85\pZ]+|[\0\s\v\x85\pZ]+$|\0', '', 'g'), ''),
        try_strptime(
            regexp_extract(
                COLUMNS('^data_(.*)'), '^[\s\v\x85\pZ]*(\d{8}|\d{4}-\d\d-\d\d)[\s\v\x85\pZ]*$', 1
            ),
            ['%Y%m%d', '%Y-%m-%d']
        )::DATE AS "day_\1"
    FROM estabelecimentos
),
filled AS (
    SELECT * EXCLUDE (day_situacao, day_inicio, day_situacao_especial) REPLACE (
        lpad(cnpj_basico, 8, '0') AS cnpj_basico,
        lpad(cnpj_ordem, 4, '0') AS cnpj_ordem,
        lpad(cnpj_dv, 2, '0') AS cnpj_dv,
        lpad(matriz_filial, 1, '0') AS matriz_filial,
        lpad(situacao_cadastral, 2, '0') AS situacao_cadastral,
        if(year(day_situacao) > 0, day_situacao, '1970-01-01') AS data_situacao,
        lpad(motivo_situacao, 2, '0') AS motivo_situacao,
        lpad(pais, 3, '0') AS pais,
        if(year(day_inicio) > 0, day_inicio, '1970-01-01') AS data_inicio,
        lpad(cnae_fiscal, 7, '0') AS cnae_fiscal,
        lpad(cep, 8, '0') AS cep,
        lpad(uf, 2, '0') AS uf,
        lpad(municipio, 4, '0') AS municipio,
        lpad(ddd_1, 2, '0') AS ddd_1,
        lpad(ddd_2, 2, '0') AS ddd_2,
        lpad(ddd_fax, 2, '0') AS ddd_fax,
        if(year(day_situacao_especial) > 0, day_situacao_especial, '1970-01-01')
            AS data_situacao_especial
    )
    FROM texts
)
SELECT
    cnpj_basico || cnpj_ordem || cnpj_dv AS cnpj,
    *,
    nullif(strftime(data_inicio, '%d/%m/%Y'), '01/01/1970') AS data_inicio_text
FROM filled
