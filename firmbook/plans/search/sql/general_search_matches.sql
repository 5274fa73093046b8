SELECT
    busca_id, cnpj,
    row_number() OVER (PARTITION BY busca_id ORDER BY cnpj) AS place,
    place - skipped BETWEEN 1 AND page_size AS on_page
FROM establishments_enriched e
JOIN secondary_activity_lists USING (cnpj)
JOIN general_search_filters f
    ON (f.cnae_fiscal IS NULL OR f.cnae_fiscal = e.cnae_fiscal)
    AND (f.matriz_filial IS NULL OR f.matriz_filial = e.matriz_filial)
    AND (f.municipio IS NULL OR f.municipio = e.municipio)
    AND (f.natureza_juridica IS NULL OR f.natureza_juridica = e.natureza_juridica)
    AND (f.opcao_mei IS NULL OR f.opcao_mei = e.opcao_mei)
    AND (f.opcao_simples IS NULL OR f.opcao_simples = e.opcao_simples)
    AND (f.porte IS NULL OR f.porte = e.porte)
    AND (f.situacao_cadastral IS NULL OR f.situacao_cadastral = e.situacao_cadastral)
    AND (f.uf IS NULL OR f.uf = e.uf)
    AND (capital_social_min IS NULL OR capital_social >= capital_social_min)
    AND (capital_social_max IS NULL OR capital_social <= capital_social_max)
    AND (qtd_socios_min IS NULL OR qtd_socios >= qtd_socios_min)
    AND (qtd_socios_max IS NULL OR qtd_socios <= qtd_socios_max)
WHERE cnae_secundario IS NULL
    OR list_contains([entry.codigo FOR entry IN secundarios], cnae_secundario)
