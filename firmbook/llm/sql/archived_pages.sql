WITH payloads AS (
    SELECT page_id,
        strlen(coalesce(html, '')) AS payload_bytes,
        sha1(coalesce(html, '')) AS digest,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS response
    FROM pages
)
SELECT page_id,
    payload_bytes,
    -- Five hexadecimal digits make four letters of base 32.
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            1 + ((('0x' || substr(digest, 1 + 5 * (letter // 4), 5))::INT >> (15 - 5 * (letter % 4))) & 31)
        ]
        FOR letter IN range(32)
    ], '') AS payload_digest,
    if(page_id = response, 'response', 'revisit') AS record_type,
    nullif(response, page_id) AS refers_to
FROM payloads
