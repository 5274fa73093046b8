SELECT
    cnae_fiscal[:2] AS division,
    count(*) AS partners,
    count(*) FILTER (faixa_etaria BETWEEN '1' AND '3') AS up_to_30,
    count(*) FILTER (faixa_etaria IN ('4', '5')) AS from_31_to_50,
    count(*) FILTER (faixa_etaria IN ('6', '7')) AS from_51_to_70,
    count(*) FILTER (faixa_etaria IN ('8', '9')) AS over_70,
    count(*) FILTER (coalesce(faixa_etaria, '') NOT BETWEEN '1' AND '9') AS age_unknown,
    median(DATE '2024-12-31' - data_entrada_sociedade)
        FILTER (data_entrada_sociedade <= DATE '2024-12-31') AS median_tenure_days
FROM load_partners
JOIN head_offices USING (cnpj_basico)
WHERE identificador_socio = '2' AND cnae_fiscal IS NOT NULL
GROUP BY 1
