SELECT DISTINCT ON (cnpj_basico) * FROM load_establishments WHERE matriz_filial = '1' ORDER BY cnpj
