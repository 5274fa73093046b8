SELECT
    requisicao_id,
    CASE WHEN r.cnpj IS NULL THEN 400 WHEN e.cnpj IS NULL THEN 404 ELSE 200 END AS status,
    r.cnpj, razao_social, situacao_cadastral, municipio_desc, cnae_desc
FROM id_lookups r
LEFT JOIN establishments_enriched e ON e.cnpj = r.cnpj
