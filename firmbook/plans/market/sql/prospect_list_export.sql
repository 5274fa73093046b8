WITH active AS (
    SELECT *, row_number() OVER (
        PARTITION BY cnpj_basico ORDER BY matriz_filial IS DISTINCT FROM '1', cnpj
    ) AS turn
    FROM load_establishments
    WHERE situacao_cadastral = '02'
), points(cnpj_basico, turn, kind, contact) AS (
    SELECT cnpj_basico, 2 * turn, 'phone', ddd_1 || '-' || telefone_1 FROM active
    UNION ALL SELECT cnpj_basico, 2 * turn + 1, 'phone', ddd_2 || '-' || telefone_2 FROM active
    UNION ALL SELECT cnpj_basico, turn, 'email', lower(email) FROM active
), reachable AS (
    SELECT cnpj_basico,
        arg_min(contact, turn) FILTER (kind = 'phone') AS phone,
        arg_min(contact, turn) FILTER (kind = 'email') AS own_email
    FROM points ANTI JOIN shared_addresses_and_contacts USING (kind, contact)
    WHERE contact IS NOT NULL
    GROUP BY ALL
), persons AS (
    SELECT cnpj_basico,
        first(nome_socio ORDER BY data_entrada_sociedade NULLS LAST, nome_socio) AS contact_name
    FROM load_partners
    WHERE identificador_socio = '2' AND nome_socio IS NOT NULL
    GROUP BY ALL
)
SELECT
    cnpj_basico, razao_social, porte, cnpj, uf,
    municipio, city.descricao AS municipio_desc,
    cnae_fiscal, activity.descricao AS cnae_desc,
    phone, own_email AS email, contact_name
FROM reachable
JOIN load_companies USING (cnpj_basico)
JOIN active USING (cnpj_basico)
LEFT JOIN persons USING (cnpj_basico)
LEFT JOIN load_code_lists city ON city.tabela = 'municipios' AND city.codigo = municipio
LEFT JOIN load_code_lists activity ON activity.tabela = 'cnaes' AND activity.codigo = cnae_fiscal
WHERE turn = 1
