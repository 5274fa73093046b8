SELECT
    lpad(cnpj_basico, 8, '0') AS cnpj_basico,
    opcao_simples[1] AS opcao_simples, data_opcao_simples, data_exclusao_simples,
    opcao_mei[1] AS opcao_mei, data_opcao_mei, data_exclusao_mei
FROM (
    SELECT cnpj_basico, opcao_simples, opcao_mei, try_strptime(
        regexp_extract(COLUMNS('^data_'), '^(19\d\d|20\d\d|2100)(\d{4}|-\d\d-\d\d)$'),
        ['%Y%m%d', '%Y-%m-%d']
    )::DATE
    FROM tax_option_texts
)
