SELECT
    cnpj,
    struct_pack(cnpj, matriz_filial, nome_fantasia) AS estabelecimento_identificacao,
    {
        situacao_cadastral: situacao_cadastral,
        situacao_motivo_desc: motivo_desc,
        data_situacao: strftime(data_situacao, '%d/%m/%Y'),
        data_abertura: strftime(data_inicio, '%d/%m/%Y'),
        situacao_especial: situacao_especial,
        data_situacao_especial: strftime(data_situacao_especial, '%d/%m/%Y')
    } AS estabelecimento_situacao,
    {codigo: cnae_fiscal, descricao: cnae_desc} AS cnae_principal,
    secundarios AS cnae_secundarios,
    struct_pack(tipo_logradouro, logradouro, numero, complemento, bairro, cep) AS endereco_rua,
    struct_pack(uf, municipio, municipio_desc, cidade_exterior, pais, pais_desc) AS endereco_local,
    struct_pack(ddd_1, telefone_1, ddd_2, telefone_2, ddd_fax, fax, email) AS estabelecimento_contato,
    struct_pack(razao_social) AS empresa_identificacao,
    {codigo: natureza_juridica, descricao: natureza_desc} AS empresa_natureza_juridica,
    {codigo: qualificacao_do_responsavel, descricao: qualificacao_desc} AS empresa_qualificacao,
    struct_pack(capital_social) AS empresa_capital,
    {codigo: porte, descricao: porte_desc} AS empresa_porte,
    ente_federativo AS empresa_ente_federativo,
    simples AS empresa_simples,
    coalesce(COLUMNS('^socios_'), [])
FROM described_establishments
JOIN secondary_activity_lists USING (cnpj)
LEFT JOIN tax_option_documents USING (cnpj_basico)
LEFT JOIN partner_lists USING (cnpj_basico)
