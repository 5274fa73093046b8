SELECT
    request_day, cliente_id,
    sum(in_hour)::BIGINT AS requests,
    sum(ids_in_hour)::BIGINT AS id_lookups,
    first(clock_hour ORDER BY in_hour DESC, clock_hour)::INT AS peak_hour,
    max(in_hour) AS peak_requests
FROM (
    SELECT
        momento::DATE AS request_day, cliente_id, hour(momento) AS clock_hour,
        count(*) AS in_hour, count(*) FILTER (rota = 'cnpj') AS ids_in_hour
    FROM (SELECT DISTINCT * FROM requisicoes)
    GROUP BY ALL
)
GROUP BY ALL
