-- The distinct trigrams of every name and search text, each row with that text's number of them.
WITH contents(content) AS (
    SELECT nome_fantasia FROM load_establishments
    UNION SELECT razao_social FROM load_companies
    UNION SELECT q FROM buscas
    UNION SELECT chave FROM requisicoes WHERE rota = 'nome'
),
words AS (
    SELECT content, '  ' || unnest(regexp_extract_all(lower(content), '[\pL\p{Nd}]+')) || ' ' AS word
    FROM contents
)
SELECT *, count(*) OVER (PARTITION BY content) AS trigrams
FROM (
    SELECT DISTINCT content, substr(word, unnest(range(1, length(word) - 1)), 3) AS trigram
    FROM words
)
