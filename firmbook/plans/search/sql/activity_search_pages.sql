-- The ids on each activity search's page, or place 0 for an empty page.
WITH searches AS (
    SELECT
        busca_id, skipped, page_size,
        regexp_full_match(cnae_fiscal, '[\s\v\x85\pZ]*\d{7}[\s\v\x85\pZ]*') AS typed_exactly,
        regexp_replace(cnae_fiscal, '\D', '', 'g')[:7] AS cnae,
        coalesce(lower(cnae_sec) IN ('true', '1', 'yes', 'on'), false) AS cnae_sec
    FROM valid_searches
    WHERE rota = 'atividade' AND length(cnae) = 7
),
matches AS (
    SELECT *, row_number() OVER (PARTITION BY busca_id ORDER BY cnpj) AS place
    FROM (
        SELECT busca_id, cnpj FROM searches JOIN load_establishments ON cnae = cnae_fiscal
        UNION SELECT busca_id, cnpj FROM searches JOIN secondary_codes ON cnae = codigo AND cnae_sec
    )
),
totals AS (
    SELECT searches.*, count(place) AS total_count
    FROM searches
    LEFT JOIN matches USING (busca_id)
    GROUP BY ALL
)
SELECT
    t.busca_id, coalesce(place, 0) AS place, cnae, cnae_sec, typed_exactly,
    total_count, ceil(total_count / page_size)::BIGINT AS total_pages,
    cnpj
FROM totals t
LEFT JOIN matches m ON m.busca_id = t.busca_id AND place - skipped BETWEEN 1 AND page_size
