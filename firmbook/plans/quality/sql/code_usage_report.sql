WITH used(tabela, column_name, code_list, codigo) AS (
    SELECT 'estabelecimentos', 'cnae_fiscal_secundaria', 'cnaes', codigo
    FROM (SELECT DISTINCT cnpj, codigo FROM secondary_codes)
    UNION ALL
    SELECT
        'estabelecimentos',
        unnest(['cnae_fiscal', 'municipio', 'motivo_situacao', 'pais']),
        unnest(['cnaes', 'municipios', 'motivos', 'paises']),
        unnest([cnae_fiscal, municipio, motivo_situacao, pais])
    FROM load_establishments
    UNION ALL
    SELECT
        'empresas',
        unnest(['natureza_juridica', 'qualificacao_do_responsavel']),
        unnest(['naturezas', 'qualificacoes']),
        unnest([natureza_juridica, qualificacao_do_responsavel])
    FROM load_companies
    UNION ALL
    SELECT
        'socios',
        unnest(['pais', 'qualificacao_socio', 'qualificacao_representante']),
        unnest(['paises', 'qualificacoes', 'qualificacoes']),
        unnest([pais, qualificacao_socio, qualificacao_representante])
    FROM load_partners
)
SELECT u.tabela, column_name, u.codigo, count(*) AS uses, l.codigo IS NOT NULL AS known, descricao
FROM used u
LEFT JOIN load_code_lists l ON l.tabela = code_list AND l.codigo = u.codigo
WHERE u.codigo IS NOT NULL
GROUP BY ALL
