SELECT cnpj, coalesce(secundarios, []) AS secundarios
FROM load_establishments
LEFT JOIN (
    SELECT cnpj, list(struct_pack(codigo, descricao) ORDER BY step) AS secundarios
    FROM secondary_codes
    LEFT JOIN (SELECT * FROM load_code_lists WHERE tabela = 'cnaes') USING (codigo)
    GROUP BY cnpj
) USING (cnpj)
