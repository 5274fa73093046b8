WITH RECURSIVE
nodes AS (SELECT owned AS node FROM ownership_links UNION SELECT holder FROM ownership_links),
shares AS (SELECT *, 1 / count(*) OVER (PARTITION BY owned) AS share FROM ownership_links),
scores(iteration, node, score) AS (
    SELECT 0, node, 1 / count(*) OVER () FROM nodes
    UNION ALL
    SELECT
        iteration + 1,
        node,
        0.15 / count(*) OVER () + 0.85 * (
            coalesce(received, 0)
            + sum(if(node IN (SELECT owned FROM shares), 0, score)) OVER () / count(*) OVER ()
        )
    FROM scores
    LEFT JOIN (
        SELECT holder AS node, sum(score * share) AS received
        FROM scores
        JOIN shares ON owned = node
        GROUP BY holder
    ) USING (node)
    WHERE iteration < 20
)
SELECT
    node AS cnpj_basico,
    score,
    (SELECT count(*) FROM ownership_links WHERE holder = node) AS direct_holdings
FROM scores
WHERE iteration = 20
