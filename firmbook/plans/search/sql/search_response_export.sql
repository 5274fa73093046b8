SELECT
    busca_id, page_count, total_count, totals.page, totals.page_size, total_pages,
    [entry FOR entry IN [
        {name: 'capital_social_max', value: capital_social_max},
        {name: 'capital_social_min', value: capital_social_min},
        {name: 'cnae_principal', value: cnae_fiscal},
        {name: 'cnae_secundario', value: cnae_secundario},
        {name: 'matriz_filial', value: matriz_filial},
        {name: 'mei', value: opcao_mei},
        {name: 'municipio', value: municipio},
        {name: 'natureza_juridica', value: natureza_juridica},
        {name: 'porte', value: porte},
        {name: 'qtd_socios_max', value: qtd_socios_max},
        {name: 'qtd_socios_min', value: qtd_socios_min},
        {name: 'simples', value: opcao_simples},
        {name: 'situacao_cadastral', value: situacao_cadastral},
        {name: 'uf', value: uf}
    ] IF entry.value != ''] AS filters,
    nullif(municipio, '') AS municipio,
    coalesce(ids, []) AS result_ids
FROM general_search_totals totals
JOIN buscas USING (busca_id)
LEFT JOIN (
    SELECT busca_id, list(cnpj ORDER BY place) AS ids
    FROM general_search_matches
    WHERE on_page
    GROUP BY busca_id
) USING (busca_id)
