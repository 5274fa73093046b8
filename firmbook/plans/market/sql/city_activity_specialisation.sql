WITH shares AS (
    SELECT
        municipio, cnae_fiscal[:2] AS division, count(*) AS establishments,
        count(*) * sum(count(*)) OVER () / (
            sum(count(*)) OVER (PARTITION BY municipio) * sum(count(*)) OVER (PARTITION BY division)
        ) AS quotient
    FROM load_establishments
    WHERE situacao_cadastral = '02' AND municipio IS NOT NULL AND cnae_fiscal IS NOT NULL
    GROUP BY 1, 2
)
SELECT
    municipio,
    row_number() OVER (PARTITION BY municipio ORDER BY quotient DESC, division)::INT AS place,
    descricao AS municipio_desc, division, establishments, quotient
FROM shares
LEFT JOIN load_code_lists ON tabela = 'municipios' AND codigo = municipio
WHERE establishments >= 3
QUALIFY place <= 3
