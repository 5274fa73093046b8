SELECT * EXCLUDE (typed_exactly)
FROM activity_search_pages
LEFT JOIN dossier_export USING (cnpj)
WHERE typed_exactly
