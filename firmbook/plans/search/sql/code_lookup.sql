SELECT DISTINCT requisicao_id, rota, r.codigo, if(tabela IS NULL, 404, 200) AS status, descricao
FROM (SELECT *, chave[:if(rota = 'cnaes', 7, 4)] AS codigo FROM requisicoes) r
LEFT JOIN load_code_lists l ON tabela = rota AND l.codigo = r.codigo
WHERE rota IN ('cnaes', 'municipios')
