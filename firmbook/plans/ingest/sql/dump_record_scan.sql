-- Each whole file is cut into tokens: quoted sections, field ends, record ends and plain text.
WITH texts AS (
    SELECT caminho, tabela, replace(if(
        count(as_utf8) = count(*),
        string_agg(as_utf8, chr(10) ORDER BY linha),
        string_agg(as_latin1, chr(10) ORDER BY linha)
    ), chr(0), '') AS content
    FROM decoded_dump_lines
    GROUP BY caminho, tabela
),
tokens AS (
    SELECT caminho, tabela, unnest(listed) AS token, generate_subscripts(listed, 1) AS step
    FROM (
        SELECT *, list_append(
            regexp_extract_all(content, '"(?:[^"]|"")*"?|;|\r?\n|[^";\r\n]+|\r'), chr(10)
        ) AS listed
        FROM texts
    )
),
placed AS (
    SELECT
        *,
        1 + coalesce(sum(len(string_split(token, chr(10))) - 1) OVER earlier, 0) AS line,
        count(*) FILTER (regexp_full_match(token, '\r?\n')) OVER earlier AS record_index,
        count(*) FILTER (regexp_full_match(token, ';|\r?\n')) OVER earlier AS field_index,
        CASE
            WHEN regexp_full_match(token, ';|\r?\n') THEN ''
            WHEN token[1] = '"' THEN replace(regexp_extract(token, '"((?:[^"]|"")*)', 1), '""', '"')
            ELSE token
        END AS piece
    FROM tokens
    WINDOW earlier AS (
        PARTITION BY caminho ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
),
field_values AS (
    SELECT
        caminho, tabela, record_index, field_index,
        min(line) AS line, string_agg(piece, '' ORDER BY step) AS field
    FROM placed
    GROUP BY ALL
)
SELECT caminho, min(line)::BIGINT AS linha, tabela, list(field ORDER BY field_index) AS fields
FROM field_values
GROUP BY caminho, tabela, record_index
HAVING count(*) > 1 OR NOT regexp_full_match(min(field), '[\s\v\x85\pZ]*')
