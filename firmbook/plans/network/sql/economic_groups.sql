WITH RECURSIVE
roots AS (
    SELECT cnpj_basico FROM load_companies
    UNION SELECT cnpj_basico FROM load_partners
    UNION SELECT holder FROM ownership_links
),
labelled(cnpj_basico, group_root) USING KEY (cnpj_basico) AS (
    SELECT cnpj_basico, cnpj_basico FROM roots
    UNION ALL
    SELECT there, min(labelled.group_root)
    FROM labelled
    JOIN neighbouring_roots ON here = labelled.cnpj_basico
    JOIN recurring.labelled known ON known.cnpj_basico = there
    WHERE labelled.group_root < known.group_root
    GROUP BY there
)
SELECT *, count(*) OVER (PARTITION BY group_root) AS group_size FROM labelled
