WITH counted AS (SELECT *, count(*) OVER (PARTITION BY codigo) AS uses FROM declared_activities)
SELECT
    a.codigo AS cnae_a,
    b.codigo AS cnae_b,
    count(*) AS together,
    a.uses AS count_a,
    b.uses AS count_b,
    count(*) / a.uses AS confidence_ab,
    count(*) / b.uses AS confidence_ba,
    count(*) * (SELECT count(DISTINCT cnpj) FROM counted) / (a.uses * b.uses) AS lift
FROM counted a
JOIN counted b ON a.cnpj = b.cnpj AND a.codigo < b.codigo
GROUP BY a.codigo, b.codigo, a.uses, b.uses
HAVING count(*) >= 5
