WITH partners AS (
    SELECT
        cnpj_basico,
        struct_pack(identificador_socio, nome_socio, cnpj_cpf_socio) AS socios_identificacao,
        {codigo: qualificacao_socio, descricao: role_desc} AS socios_qualificacao,
        struct_pack(representante_legal, nome_representante) AS socios_representante,
        {codigo: qualificacao_representante, descricao: proxy_role_desc}
            AS socios_qualificacao_representante,
        struct_pack(pais, pais_desc) AS socios_localizacao,
        data_entrada_sociedade AS socios_data_entrada_sociedade,
        faixa_etaria AS socios_faixa_etaria,
        row_number() OVER (ORDER BY
            identificador_socio NULLS FIRST, nome_socio NULLS FIRST, cnpj_cpf_socio NULLS FIRST,
            qualificacao_socio NULLS FIRST, representante_legal NULLS FIRST,
            nome_representante NULLS FIRST, qualificacao_representante NULLS FIRST,
            pais NULLS FIRST, data_entrada_sociedade NULLS FIRST, faixa_etaria NULLS FIRST
        ) AS step
    FROM described_partners
),
company_side AS (
    SELECT
        cnpj,
        struct_pack(cnpj_basico, razao_social) AS empresa_identificacao,
        {codigo: natureza_juridica, descricao: natureza_desc} AS empresa_natureza_juridica,
        {codigo: qualificacao_do_responsavel, descricao: qualificacao_desc} AS empresa_qualificacao,
        struct_pack(capital_social) AS empresa_capital,
        porte AS empresa_porte,
        ente_federativo AS empresa_ente_federativo,
        if(has_tax_row, {
            simples: struct_pack(opcao_simples, data_opcao_simples, data_exclusao_simples),
            mei: struct_pack(opcao_mei, data_opcao_mei, data_exclusao_mei)
        }, NULL) AS empresa_simples,
        coalesce(COLUMNS('^socios_'), [])
    FROM described_establishments
    LEFT JOIN (
        SELECT cnpj_basico, list(COLUMNS('^socios_') ORDER BY step) FROM partners GROUP BY 1
    ) USING (cnpj_basico)
    WHERE has_company
)
SELECT
    cnpj,
    company_side.* EXCLUDE (cnpj),
    struct_pack(cnpj, cnpj_basico, cnpj_ordem, cnpj_dv, matriz_filial, nome_fantasia)
        AS estabelecimento_identificacao,
    {
        situacao_cadastral: situacao_cadastral,
        data_situacao: data_situacao,
        motivo_situacao: motivo_situacao,
        motivo_situacao_desc: motivo_desc,
        situacao_especial: situacao_especial,
        data_situacao_especial: data_situacao_especial
    } AS estabelecimento_situacao,
    {
        cnae_fiscal: cnae_fiscal,
        cnae_fiscal_desc: cnae_desc,
        cnae_fiscal_secundaria: cnae_fiscal_secundaria
    } AS estabelecimento_cnae,
    struct_pack(tipo_logradouro, logradouro, numero, complemento, bairro, cep) AS endereco_rua,
    struct_pack(uf, municipio, municipio_desc, cidade_exterior, pais, pais_desc) AS endereco_local,
    struct_pack(ddd_1, telefone_1, ddd_2, telefone_2, ddd_fax, fax, email) AS estabelecimento_contato,
    data_inicio AS estabelecimento_data_inicio
FROM described_establishments
LEFT JOIN company_side USING (cnpj)
