WITH shares AS (
    SELECT municipio, cnae_fiscal, cnpj_basico,
        coalesce(group_root, cnpj_basico) AS holder,
        count(*) OVER (PARTITION BY municipio, cnae_fiscal) AS market,
        count(*) OVER (PARTITION BY municipio, cnae_fiscal, cnpj_basico) / market AS of_company,
        count(*) OVER (PARTITION BY municipio, cnae_fiscal, holder) / market AS of_group
    FROM load_establishments
    LEFT JOIN economic_groups USING (cnpj_basico)
    WHERE situacao_cadastral = '02' AND municipio IS NOT NULL AND cnae_fiscal IS NOT NULL
)
SELECT
    municipio, cnae_fiscal,
    count(*) AS establishments,
    count(DISTINCT cnpj_basico) AS companies,
    count(DISTINCT holder) AS owner_groups,
    avg(of_company) AS company_index,
    avg(of_group) AS group_index,
    first(holder ORDER BY of_group DESC, holder) AS leading_group,
    max(of_group) AS leading_share
FROM shares
GROUP BY ALL
