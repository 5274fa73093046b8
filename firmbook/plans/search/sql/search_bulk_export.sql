SELECT cnpj, row_number() OVER (ORDER BY cnpj) AS place, * EXCLUDE (cnpj)
FROM dossier_export
WHERE cnae_principal.codigo = '6201501'
