WITH audited AS (
    SELECT * FROM (VALUES
        ('empresas', 'razao_social'), ('estabelecimentos', 'nome_fantasia'),
        ('estabelecimentos', 'logradouro'), ('estabelecimentos', 'bairro'), ('socios', 'nome_socio')
    ) named(tabela, column_name)
    UNION ALL SELECT tabela, 'descricao' FROM registry_tables WHERE code_width IS NOT NULL
),
contents(tabela, column_name, content) AS (
    SELECT 'empresas', 'razao_social', razao_social FROM load_companies
    UNION ALL SELECT 'estabelecimentos', 'nome_fantasia', nome_fantasia FROM load_establishments
    UNION ALL SELECT 'estabelecimentos', 'logradouro', logradouro FROM load_establishments
    UNION ALL SELECT 'estabelecimentos', 'bairro', bairro FROM load_establishments
    UNION ALL SELECT 'socios', 'nome_socio', nome_socio FROM load_partners
    UNION ALL SELECT tabela, 'descricao', descricao FROM load_code_lists
)
SELECT
    tabela, column_name,
    count(content) AS filled,
    count(*) FILTER (len(letters) > 0) AS accented,
    count(*) FILTER (contains(content, chr(65533))) AS broken,
    array_to_string(list_sort(list_distinct(flatten(list(letters)))), '') AS accents,
    (min(content) FILTER (contains(content, chr(65533))))[:100] AS broken_example
FROM (
    SELECT *, regexp_extract_all(content, '[áéíóúâêôãõçÁÉÍÓÚÂÊÔÃÕÇ]') AS letters
    FROM audited
    LEFT JOIN contents USING (tabela, column_name)
)
GROUP BY ALL
