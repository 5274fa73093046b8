WITH members AS (
    SELECT up.owned AS cnpj_basico, min(up.holder) AS ring_root, count(*) AS ring_size
    FROM indirect_owners up
    JOIN indirect_owners down ON down.owned = up.holder AND down.holder = up.owned
    GROUP BY 1
),
inner_links AS (
    SELECT a.ring_root, count(*) AS ring_links
    FROM ownership_links
    JOIN members a ON a.cnpj_basico = owned
    JOIN members b ON b.cnpj_basico = holder AND b.ring_root = a.ring_root
    GROUP BY 1
)
SELECT * FROM members JOIN inner_links USING (ring_root)
