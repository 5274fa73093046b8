WITH sized AS (
    SELECT
        caminho,
        upper(string_split(caminho, '/')[-1]) AS file_name,
        (coalesce(sum(octet_length(conteudo)), 0) + count(*) - 1)::BIGINT AS size_bytes
    FROM arquivos
    GROUP BY caminho
),
routed AS (
    SELECT caminho, arg_min(tabela, priority) AS tabela, size_bytes
    FROM sized
    LEFT JOIN registry_tables
        ON contains(file_name, token)
        AND (token = 'ESTABELE' OR contains(file_name, 'CSV'))
        AND NOT starts_with(file_name, '.')
    GROUP BY ALL
)
SELECT *, CASE WHEN tabela IS NULL THEN 'ignore' WHEN size_bytes = 0 THEN 'skip_empty' ELSE 'load' END
    AS decision
FROM routed
