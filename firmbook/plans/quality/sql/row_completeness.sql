WITH contents(tabela, fields) AS (
    SELECT 'empresas', [*COLUMNS(*)] FROM company_texts
    UNION ALL SELECT 'socios', [*COLUMNS(*)] FROM partner_texts
    UNION ALL SELECT 'simples', [*COLUMNS(*)] FROM tax_option_texts
    UNION ALL
    SELECT 'estabelecimentos', [*COLUMNS(* EXCLUDE (entrega_id, referencia, recebido_em))]
    FROM establishment_texts
    WHERE entrega_id IS NULL
)
SELECT
    tabela,
    list_count(fields)::INT AS filled_fields,
    count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY tabela) AS share,
    bool_and(list_count(fields) = len(fields)) AS complete
FROM contents
GROUP BY 1, 2
