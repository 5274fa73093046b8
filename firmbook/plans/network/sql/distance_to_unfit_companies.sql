WITH RECURSIVE reached(cnpj_basico, distance, nearest_unfit) USING KEY (cnpj_basico) AS (
    SELECT DISTINCT cnpj_basico, 0, cnpj_basico
    FROM load_establishments
    WHERE matriz_filial = '1' AND situacao_cadastral = '04'
    UNION ALL
    SELECT there, min(distance) + 1, min(nearest_unfit)
    FROM reached
    JOIN neighbouring_roots ON here = cnpj_basico
    WHERE there NOT IN (SELECT cnpj_basico FROM recurring.reached)
    GROUP BY there
)
SELECT * FROM reached
