SELECT busca_id, place, dossier_export.*
FROM general_search_matches
JOIN dossier_export USING (cnpj)
WHERE on_page
