SELECT DISTINCT ON (cnpj_basico) *
FROM typed_companies
WHERE cnpj_basico IS NOT NULL
ORDER BY ALL DESC NULLS LAST
