SELECT
    e.*,
    c.* EXCLUDE (cnpj_basico),
    t.* EXCLUDE (cnpj_basico),
    c.cnpj_basico IS NOT NULL AS has_company,
    t.cnpj_basico IS NOT NULL AS has_tax_row,
    a.descricao AS cnae_desc,
    m.descricao AS municipio_desc,
    s.descricao AS motivo_desc,
    p.descricao AS pais_desc,
    n.descricao AS natureza_desc,
    q.descricao AS qualificacao_desc,
    CASE porte
        WHEN '00' THEN 'Não informado'
        WHEN '01' THEN 'Micro empresa'
        WHEN '03' THEN 'Empresa de pequeno porte'
        WHEN '05' THEN 'Demais'
    END AS porte_desc,
    (SELECT count(*) FROM load_partners r WHERE r.cnpj_basico = e.cnpj_basico) AS qtd_socios
FROM load_establishments e
LEFT JOIN load_companies c ON c.cnpj_basico = e.cnpj_basico
LEFT JOIN load_tax_options t ON t.cnpj_basico = e.cnpj_basico
LEFT JOIN load_code_lists a ON a.tabela = 'cnaes' AND a.codigo = cnae_fiscal
LEFT JOIN load_code_lists m ON m.tabela = 'municipios' AND m.codigo = municipio
LEFT JOIN load_code_lists s ON s.tabela = 'motivos' AND s.codigo = motivo_situacao
LEFT JOIN load_code_lists p ON p.tabela = 'paises' AND p.codigo = pais
LEFT JOIN load_code_lists n ON n.tabela = 'naturezas' AND n.codigo = natureza_juridica
LEFT JOIN load_code_lists q ON q.tabela = 'qualificacoes' AND q.codigo = qualificacao_do_responsavel
