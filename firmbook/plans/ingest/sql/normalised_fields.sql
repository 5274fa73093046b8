SELECT * EXCLUDE (trimmed) REPLACE (CASE
    WHEN kind = 'date' THEN coalesce(strftime(
        try_strptime(regexp_extract(trimmed, '^(19\d\d|20\d\d|2100)\d{4}$'), '%Y%m%d'), '%d/%m/%Y'
    ), '')
    WHEN trimmed = '' THEN ''
    ELSE field
END AS field)
FROM (
    SELECT *, regexp_replace(field, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS trimmed
    FROM dump_fields
)
