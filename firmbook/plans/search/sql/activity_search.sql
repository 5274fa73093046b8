SELECT * EXCLUDE (cnae, cnae_sec, typed_exactly)
FROM activity_search_pages
LEFT JOIN printed_establishments USING (cnpj)
