SELECT
    cnpj, cnpj_basico, matriz_filial, nome_fantasia, situacao_cadastral, data_situacao,
    motivo_situacao, motivo_desc, data_inicio, cnae_fiscal, cnae_desc, cep, uf, municipio,
    municipio_desc, pais, pais_desc, razao_social, natureza_juridica, natureza_desc,
    qualificacao_do_responsavel, qualificacao_desc, capital_social, porte, porte_desc,
    ente_federativo, opcao_simples, opcao_mei, qtd_socios
FROM described_establishments
