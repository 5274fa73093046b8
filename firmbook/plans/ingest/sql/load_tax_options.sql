SELECT DISTINCT ON (cnpj_basico) *
FROM typed_tax_options
WHERE cnpj_basico IS NOT NULL
ORDER BY ALL DESC NULLS LAST
