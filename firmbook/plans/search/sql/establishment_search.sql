WITH searches AS (
    SELECT *, regexp_replace(cnpj, '\D', '', 'g') AS digits, '%' || q || '%' AS pattern
    FROM valid_searches
    WHERE rota = 'estabelecimentos'
),
matches AS (
    SELECT busca_id, e.cnpj, row_number() OVER (PARTITION BY busca_id ORDER BY e.cnpj) AS place
    FROM searches s
    JOIN load_establishments e
        ON (coalesce(s.uf, '') = '' OR upper(s.uf)[:2] = e.uf)
        AND (coalesce(s.municipio, '') = '' OR s.municipio[:4] = e.municipio)
        AND (coalesce(s.cnae_fiscal, '') = '' OR s.cnae_fiscal[:7] = e.cnae_fiscal)
        AND (coalesce(s.matriz_filial, '') = '' OR s.matriz_filial[:1] = e.matriz_filial)
        AND (coalesce(s.cnpj_basico, '') = '' OR lpad(s.cnpj_basico, 8, '0') = e.cnpj_basico)
        AND (
            coalesce(s.situacao_cadastral, '') = ''
            OR lpad(s.situacao_cadastral, 2, '0') = e.situacao_cadastral
        )
        AND (length(digits) IS DISTINCT FROM 14 OR digits = e.cnpj)
        AND (coalesce(q, '') = '' OR nome_fantasia LIKE pattern OR e.cnpj LIKE pattern)
),
totals AS (
    SELECT busca_id, skipped, page_size, count(place) AS total_count
    FROM searches
    LEFT JOIN matches USING (busca_id)
    GROUP BY ALL
)
SELECT
    t.busca_id, coalesce(place, 0) AS place,
    total_count, ceil(total_count / page_size)::BIGINT AS total_pages,
    e.*
FROM totals t
LEFT JOIN matches m ON m.busca_id = t.busca_id AND place - skipped BETWEEN 1 AND page_size
LEFT JOIN printed_establishments e ON e.cnpj = m.cnpj
