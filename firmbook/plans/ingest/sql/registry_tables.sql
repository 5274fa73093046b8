-- The ten tables in routing order, with their file name token, number of fields and code width.
SELECT * FROM (VALUES
    (1, 'empresas', 'EMPRE', 7, NULL),
    (2, 'estabelecimentos', 'ESTABELE', 30, NULL),
    (3, 'socios', 'SOCIO', 11, NULL),
    (4, 'simples', 'SIMPLES', 7, NULL),
    (5, 'cnaes', 'CNAE', 2, 7),
    (6, 'motivos', 'MOTI', 2, 2),
    (7, 'municipios', 'MUNIC', 2, 4),
    (8, 'naturezas', 'NATJU', 2, 4),
    (9, 'paises', 'PAIS', 2, 3),
    (10, 'qualificacoes', 'QUALS', 2, 2)
) listed(priority, tabela, token, field_count, code_width)
