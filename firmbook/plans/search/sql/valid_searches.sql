SELECT
    * EXCLUDE (page, page_size),
    coalesce(page, 1) AS page,
    least(coalesce(page_size, 100), 1000) AS page_size,
    (coalesce(page, 1) - 1)::BIGINT * least(coalesce(page_size, 100), 1000) AS skipped
FROM buscas
WHERE coalesce(page, 1) >= 1 AND coalesce(page_size, 1) >= 1
