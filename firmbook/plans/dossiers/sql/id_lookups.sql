SELECT DISTINCT requisicao_id, momento, cliente_id, if(length(digits) = 14, digits, NULL) AS cnpj
FROM (SELECT *, regexp_replace(chave, '\D', '', 'g') AS digits FROM requisicoes)
WHERE rota = 'cnpj'
