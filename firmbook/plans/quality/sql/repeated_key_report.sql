WITH keyed(tabela, row_key, content) AS (
    SELECT 'empresas', cnpj_basico, to_json(r) FROM typed_companies r
    UNION ALL SELECT 'simples', cnpj_basico, to_json(r) FROM typed_tax_options r
    UNION ALL
    SELECT 'estabelecimentos', cnpj, to_json(r) FROM typed_establishments r WHERE entrega_id IS NULL
),
repeated AS (
    SELECT tabela, row_key, count(*) AS copies, list(DISTINCT content) AS contents
    FROM keyed
    WHERE row_key IS NOT NULL
    GROUP BY ALL
    HAVING count(*) > 1
)
SELECT tabela, row_key, copies, len(contents) AS variants, list_filter(
    json_keys(contents[1]),
    lambda name: list_unique([coalesce(content ->> name, '') FOR content IN contents]) > 1
) AS differing_columns
FROM repeated
