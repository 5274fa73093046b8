SELECT busca_id, codigo, descricao
FROM (SELECT *, regexp_extract_all(upper(coalesce(q, '')), '[^,\s\v\x85\pZ]+') AS terms FROM buscas)
JOIN load_code_lists ON tabela = rota
WHERE rota IN ('cnaes', 'municipios') AND terms = [
    term FOR term IN terms IF contains(upper(codigo), term) OR contains(upper(descricao), term)
]
