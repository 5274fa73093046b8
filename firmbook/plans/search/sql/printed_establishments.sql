SELECT * REPLACE (
    strftime(data_situacao, '%d/%m/%Y') AS data_situacao,
    strftime(data_inicio, '%d/%m/%Y') AS data_inicio,
    strftime(data_situacao_especial, '%d/%m/%Y') AS data_situacao_especial
)
FROM load_establishments
