SELECT
    concat_ws(
        ',',
        if(grouping(uf) = 0, 'uf', NULL),
        if(grouping(situacao_cadastral) = 0, 'situacao_cadastral', NULL),
        if(grouping(porte) = 0, 'porte', NULL),
        if(grouping(opcao_simples) = 0, 'opcao_simples', NULL)
    ) AS facets,
    uf, situacao_cadastral, porte, opcao_simples,
    count(*) AS establishments,
    count(DISTINCT cnpj_basico) AS companies
FROM establishments_enriched
GROUP BY CUBE (uf, situacao_cadastral, porte, opcao_simples)
HAVING count(*) > 0
