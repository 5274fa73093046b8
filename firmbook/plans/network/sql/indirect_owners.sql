-- Every owner above each root, with the fewest links to it.
WITH RECURSIVE above(owned, holder, distance) USING KEY (owned, holder) AS (
    SELECT owned, holder, 1 FROM ownership_links
    UNION ALL
    SELECT DISTINCT above.owned, link.holder, distance + 1
    FROM above
    JOIN ownership_links link ON link.owned = above.holder
    WHERE (above.owned, link.holder) NOT IN (SELECT (owned, holder) FROM recurring.above)
)
SELECT * FROM above
