SELECT
    requisicao_id,
    CASE WHEN r.cnpj IS NULL THEN 400 WHEN d.cnpj IS NULL THEN 404 ELSE 200 END AS status,
    r.cnpj,
    d.* EXCLUDE (cnpj)
FROM id_lookups r
LEFT JOIN dossier_export d ON d.cnpj = r.cnpj
