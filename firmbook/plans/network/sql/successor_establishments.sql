WITH successions AS (
    SELECT
        opened.cnpj,
        closed.cnpj AS predecessor_cnpj,
        (opened.data_inicio - closed.data_situacao)::INT AS gap_days,
        coalesce(opened.cnae_fiscal = closed.cnae_fiscal, false) AS same_activity
    FROM load_establishments opened
    JOIN load_establishments closed USING (cep, numero)
    WHERE numero SIMILAR TO '\d+'
        AND opened.cnpj_basico <> closed.cnpj_basico
        AND closed.situacao_cadastral = '08'
        AND gap_days BETWEEN 0 AND 180
    QUALIFY row_number() OVER (PARTITION BY opened.cnpj ORDER BY gap_days, closed.cnpj) = 1
)
SELECT *, EXISTS (
    SELECT 1
    FROM load_partners a
    JOIN load_partners b USING (cnpj_cpf_socio, nome_socio)
    WHERE a.cnpj_basico = cnpj[:8] AND b.cnpj_basico = predecessor_cnpj[:8]
) AS shared_partner
FROM successions
