SELECT
    p.*,
    strftime(data_entrada_sociedade, '%d/%m/%Y') AS printed_entry,
    r.descricao AS role_desc,
    c.descricao AS pais_desc,
    x.descricao AS proxy_role_desc,
    CASE faixa_etaria
        WHEN '0' THEN 'Não informada'
        WHEN '9' THEN 'Maior de 80 anos'
        ELSE 'Entre '
            || ['0 a 12', '13 a 20', '21 a 30', '31 a 40', '41 a 50', '51 a 60', '61 a 70', '71 a 80']
                [try_cast(faixa_etaria AS INT)]
            || ' anos'
    END AS age_desc
FROM load_partners p
LEFT JOIN load_code_lists r ON r.tabela = 'qualificacoes' AND r.codigo = qualificacao_socio
LEFT JOIN load_code_lists c ON c.tabela = 'paises' AND c.codigo = pais
LEFT JOIN load_code_lists x ON x.tabela = 'qualificacoes' AND x.codigo = qualificacao_representante
