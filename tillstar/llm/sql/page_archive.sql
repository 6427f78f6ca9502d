-- The first page with a payload is its response. Base 32 spells five bits of the digest at a time.
WITH payloads AS (
    SELECT page_id, url, strlen(coalesce(html, '')) AS payload_bytes,
        unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits
    FROM pages
), captures AS (
    SELECT *, rank() OVER copies > 1 AS is_revisit, first(page_id) OVER copies AS original
    FROM payloads WINDOW copies AS (PARTITION BY bits ORDER BY page_id NULLS LAST, url NULLS FIRST)
)
SELECT page_id, payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substring(bits, start, 5))::INTEGER + 1]
        FOR start IN range(1, 160, 5)], '') AS payload_digest,
    if(is_revisit, 'revisit', 'response') AS record_type,
    if(is_revisit, original, NULL) AS refers_to
FROM captures
