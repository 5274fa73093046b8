SELECT
    busca_id,
    row_number() OVER (PARTITION BY busca_id ORDER BY cnpj) AS place,
    count(*) OVER (PARTITION BY busca_id) AS total_count,
    cnpj, nome_fantasia, razao_social
FROM load_establishments
LEFT JOIN load_companies USING (cnpj_basico), (
    SELECT
        busca_id, skipped, page_size,
        regexp_extract_all(upper(coalesce(q, '')), '[^,\s\v\x85\pZ]+') AS terms
    FROM valid_searches
    WHERE rota = 'nomes'
)
WHERE terms = [
    term FOR term IN terms
    IF contains(upper(nome_fantasia), term) OR contains(upper(razao_social), term)
]
QUALIFY place - skipped BETWEEN 1 AND page_size
