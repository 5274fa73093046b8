SELECT cnpj, cnae_fiscal AS codigo FROM load_establishments WHERE cnae_fiscal IS NOT NULL
UNION SELECT cnpj, codigo FROM secondary_codes
