SELECT
    busca_id, row_number() OVER (PARTITION BY busca_id ORDER BY codigo) AS place, codigo, descricao
FROM valid_searches s
JOIN load_code_lists ON tabela = rota
WHERE rota IN ('cnaes', 'municipios')
    AND (coalesce(q, '') = '' OR descricao LIKE '%' || q || '%')
    AND (rota = 'cnaes' OR coalesce(uf, '') = '' OR EXISTS (
        SELECT 1 FROM load_establishments e WHERE e.municipio = codigo AND e.uf = upper(s.uf)
    ))
QUALIFY place - skipped BETWEEN 1 AND page_size
