WITH contents(tabela, row_key, content) AS (
    SELECT 'empresas', cnpj_basico, razao_social FROM load_companies
    UNION ALL SELECT 'estabelecimentos', cnpj, nome_fantasia FROM load_establishments
    UNION ALL SELECT * FROM load_code_lists
)
SELECT
    tabela, row_key,
    content[:100] AS preview,
    regexp_matches(coalesce(content, ''), '[áéíóúâêôãõçÁÉÍÓÚÂÊÔÃÕÇ]') AS has_accents,
    contains(coalesce(content, ''), chr(65533)) AS is_broken
FROM contents
QUALIFY row_number() OVER (PARTITION BY tabela ORDER BY row_key) <= 5
