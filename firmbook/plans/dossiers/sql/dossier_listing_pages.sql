SELECT
    cnpj,
    (row_number() OVER (ORDER BY cnpj) - 1) // 1000 + 1 AS page,
    ((row_number() OVER (ORDER BY cnpj) - 1) % 1000 + 1)::INT AS place,
    count(*) OVER () AS total_count,
    ceil(count(*) OVER () / 1000)::BIGINT AS total_pages,
    * EXCLUDE (cnpj)
FROM dossier_export
