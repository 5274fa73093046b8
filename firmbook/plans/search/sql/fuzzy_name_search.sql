WITH named AS (
    SELECT cnpj, unnest([nome_fantasia, razao_social]) AS content
    FROM load_establishments
    LEFT JOIN load_companies USING (cnpj_basico)
),
searches AS (SELECT busca_id, q AS content FROM buscas WHERE rota = 'nomes'),
scored AS (
    SELECT busca_id, b.content, count(*) / (a.trigrams + b.trigrams - count(*)) AS similarity
    FROM searches
    JOIN name_trigrams a USING (content)
    JOIN name_trigrams b ON a.trigram = b.trigram
    GROUP BY busca_id, b.content, a.trigrams, b.trigrams
)
SELECT
    busca_id,
    row_number() OVER (PARTITION BY busca_id ORDER BY max(similarity) DESC, cnpj)::INT AS place,
    cnpj,
    max(similarity) AS similarity
FROM scored
JOIN named USING (content)
WHERE similarity >= 0.3
GROUP BY busca_id, cnpj
QUALIFY place <= 10
