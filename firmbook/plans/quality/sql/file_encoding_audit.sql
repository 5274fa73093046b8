-- In UTF-8 an accented letter is the byte C3 and then its code point less 64, valid line or not.
WITH decodings AS (
    SELECT
        caminho, encoding,
        CASE encoding
            WHEN 'utf-8' THEN as_utf8 IS NOT NULL
            WHEN 'cp1252' THEN NOT regexp_matches(as_latin1, '[\x81\x8d\x8f\x90\x9d]')
            ELSE true
        END AS readable,
        as_utf8 IS NOT NULL AS is_utf8,
        if(encoding LIKE 'utf%', coalesce(as_utf8, chr(65533) || array_to_string([
            chr(unicode(byte) + 64) FOR byte IN regexp_extract_all(as_latin1, '\xc3([\x80-\xbf])', 1)
        ], '')), as_latin1) AS content
    FROM decoded_dump_lines, unnest(['utf-8', 'latin-1', 'cp1252', 'utf8-lossy']) tried(encoding)
),
findings AS (
    SELECT
        caminho, encoding,
        bool_and(readable) AS readable,
        encoding = if(bool_and(is_utf8), 'utf-8', 'latin-1') AS chosen,
        count(*) AS line_count,
        count(*) FILTER (len(letters) > 0) AS accent_lines,
        count(*) FILTER (contains(content, chr(65533))) AS broken_lines,
        array_to_string(list_sort(list_distinct(flatten(list(letters)))), '') AS accents
    FROM (SELECT *, regexp_extract_all(content, '[áéíóúâêôãõçÁÉÍÓÚÂÊÔÃÕÇ]') AS letters FROM decodings)
    GROUP BY caminho, encoding
)
SELECT caminho, encoding, readable, chosen, if(readable, COLUMNS('line|accents'), NULL)
FROM findings
