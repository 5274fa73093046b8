SELECT * FROM typed_partners WHERE cnpj_basico IS NOT NULL
