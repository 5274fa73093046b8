SELECT owned AS cnpj_basico, holder AS owner_root, distance
FROM indirect_owners
WHERE holder NOT IN (SELECT owned FROM ownership_links)
