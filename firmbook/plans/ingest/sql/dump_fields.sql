-- Every field of every record with its position from 1 and how its column is read.
SELECT *, CASE
    WHEN (tabela, place) IN (
        ('estabelecimentos', 7), ('estabelecimentos', 11), ('estabelecimentos', 30), ('socios', 6),
        ('simples', 3), ('simples', 4), ('simples', 6), ('simples', 7)
    ) THEN 'date'
    WHEN (tabela, place) = ('empresas', 5) THEN 'money'
    ELSE 'text'
END AS kind
FROM (
    SELECT caminho, linha, tabela, unnest(fields) AS field, generate_subscripts(fields, 1) AS place
    FROM dump_record_scan
)
