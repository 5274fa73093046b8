SELECT cnpj_basico, if(opcao_simples IS NULL AND opcao_mei IS NULL, NULL, {
    simples: if(
        opcao_simples IS NULL,
        NULL,
        struct_pack(opcao_simples, data_opcao_simples, data_exclusao_simples)
    ),
    mei: if(opcao_mei IS NULL, NULL, struct_pack(opcao_mei, data_opcao_mei, data_exclusao_mei))
}) AS simples
FROM (
    SELECT cnpj_basico, opcao_simples, opcao_mei, strftime(COLUMNS('^data_'), '%d/%m/%Y')
    FROM load_tax_options
)
