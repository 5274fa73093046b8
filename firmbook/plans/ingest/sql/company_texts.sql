SELECT nullif(regexp_replace(COLUMNS(*), '^[\0\s\v\x85\pZ]+|[\0\s\v\x85\pZ]+$|\0', '', 'g'), '')
FROM empresas
