WITH applied AS (
    SELECT busca_id, list(name ORDER BY name) AS filters
    FROM (
        UNPIVOT (
            SELECT busca_id, COLUMNS(* EXCLUDE (busca_id, page, page_size, skipped))::VARCHAR
            FROM general_search_filters
        ) ON COLUMNS(* EXCLUDE busca_id)
    )
    GROUP BY busca_id
)
SELECT
    busca_id,
    count(cnpj) AS total_count,
    count(*) FILTER (on_page) AS page_count,
    page,
    page_size,
    ceil(count(cnpj) / page_size)::BIGINT AS total_pages,
    coalesce(filters, []) AS filters
FROM general_search_filters
LEFT JOIN applied USING (busca_id)
LEFT JOIN general_search_matches USING (busca_id)
GROUP BY busca_id, page, page_size, filters
