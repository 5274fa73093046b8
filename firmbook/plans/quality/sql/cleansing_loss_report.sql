WITH widths(tabela, column_name, width) AS (VALUES
    ('empresas', 'cnpj_basico', 8), ('empresas', 'natureza_juridica', 4),
    ('empresas', 'qualificacao_do_responsavel', 2), ('empresas', 'capital_social', NULL),
    ('empresas', 'porte', 2),
    ('estabelecimentos', 'cnpj_basico', 8), ('estabelecimentos', 'cnpj_ordem', 4),
    ('estabelecimentos', 'cnpj_dv', 2), ('estabelecimentos', 'matriz_filial', 1),
    ('estabelecimentos', 'situacao_cadastral', 2), ('estabelecimentos', 'data_situacao', NULL),
    ('estabelecimentos', 'motivo_situacao', 2), ('estabelecimentos', 'pais', 3),
    ('estabelecimentos', 'data_inicio', NULL), ('estabelecimentos', 'cnae_fiscal', 7),
    ('estabelecimentos', 'cep', 8), ('estabelecimentos', 'uf', 2),
    ('estabelecimentos', 'municipio', 4), ('estabelecimentos', 'ddd_1', 2),
    ('estabelecimentos', 'ddd_2', 2), ('estabelecimentos', 'ddd_fax', 2),
    ('estabelecimentos', 'data_situacao_especial', NULL),
    ('socios', 'cnpj_basico', 8), ('socios', 'identificador_socio', 1),
    ('socios', 'qualificacao_socio', 2), ('socios', 'data_entrada_sociedade', NULL),
    ('socios', 'pais', 3), ('socios', 'representante_legal', 1),
    ('socios', 'qualificacao_representante', 2), ('socios', 'faixa_etaria', 1),
    ('simples', 'cnpj_basico', 8), ('simples', 'opcao_simples', 1),
    ('simples', 'data_opcao_simples', NULL), ('simples', 'data_exclusao_simples', NULL),
    ('simples', 'opcao_mei', 1), ('simples', 'data_opcao_mei', NULL),
    ('simples', 'data_exclusao_mei', NULL)
),
text_rows AS (
    SELECT 'empresas' AS tabela, * FROM company_texts
    UNION ALL BY NAME SELECT 'socios' AS tabela, * FROM partner_texts
    UNION ALL BY NAME SELECT 'simples' AS tabela, * FROM tax_option_texts
    UNION ALL BY NAME
    SELECT 'estabelecimentos' AS tabela, * EXCLUDE (entrega_id, referencia, recebido_em)
    FROM establishment_texts
    WHERE entrega_id IS NULL
),
fates AS (
    SELECT tabela, column_name, CASE
        WHEN content IS NULL THEN 'blank'
        WHEN length(content) < width THEN 'padded'
        WHEN length(content) > width THEN 'cut'
        WHEN length(content) = width THEN 'intact'
        WHEN column_name = 'capital_social'
            AND try_cast(translate(content, ',_', '.x') AS DECIMAL(20, 2)) >= 0 THEN 'intact'
        WHEN column_name <> 'capital_social' AND try_strptime(
            regexp_extract(content, '^(19\d\d|20\d\d|2100)(\d{4}|-\d\d-\d\d)$'),
            ['%Y%m%d', '%Y-%m-%d']
        ) IS NOT NULL THEN 'intact'
        ELSE 'rejected'
    END AS fate
    FROM text_rows UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(* EXCLUDE tabela)))
    JOIN widths USING (tabela, column_name)
)
SELECT
    tabela, column_name,
    CASE WHEN width > 0 THEN 'code' WHEN column_name LIKE 'data%' THEN 'date' ELSE 'money' END AS kind,
    count(*) FILTER (fate = 'blank') AS blank,
    count(*) FILTER (fate = 'rejected') AS rejected,
    count(*) FILTER (fate = 'padded') AS padded,
    count(*) FILTER (fate = 'cut') AS cut,
    count(*) FILTER (fate = 'intact') AS intact
FROM widths
LEFT JOIN fates USING (tabela, column_name)
GROUP BY ALL
