WITH tested(tabela, row_key, outcomes) AS (
    SELECT 'estabelecimentos', cnpj, [
        data_situacao < data_inicio,
        situacao_cadastral = '08' AND data_situacao IS NULL,
        uf = 'EX' AND pais IS NULL
    ] FROM load_establishments
    UNION ALL
    SELECT 'socios', cnpj_basico, [
        identificador_socio = '1' AND length(cnpj_cpf_socio) IS DISTINCT FROM 14,
        identificador_socio = '1' AND starts_with(cnpj_cpf_socio, cnpj_basico)
    ] FROM load_partners
    UNION ALL
    SELECT 'simples', cnpj_basico, [
        data_exclusao_simples < data_opcao_simples OR data_exclusao_mei < data_opcao_mei,
        opcao_simples = 'S' AND data_exclusao_simples > data_opcao_simples,
        opcao_mei = 'S' AND opcao_simples = 'N'
    ] FROM load_tax_options
),
rules(tabela, place, rule) AS (VALUES
    ('estabelecimentos', 1, 'status_before_opening'),
    ('estabelecimentos', 2, 'closed_without_date'),
    ('estabelecimentos', 3, 'abroad_without_country'),
    ('socios', 1, 'company_without_id'),
    ('socios', 2, 'owns_itself'),
    ('simples', 1, 'left_before_joining'),
    ('simples', 2, 'member_after_exit'),
    ('simples', 3, 'sole_trader_outside_regime')
)
SELECT
    tabela, rule,
    count(row_key) AS row_count,
    count(*) FILTER (outcomes[place]) AS violations,
    min(row_key) FILTER (outcomes[place]) AS first_key
FROM rules
LEFT JOIN tested USING (tabela)
GROUP BY ALL
