-- uses: accepted_messages
WITH counted AS (
    SELECT msg_offset, position IS NOT NULL AS is_accepted,
           count(position) OVER so_far AS processed,
           count(*) OVER so_far - count(position) OVER so_far AS errors
    FROM sale_messages LEFT JOIN accepted_messages ON position = msg_offset
    WINDOW so_far AS (ORDER BY msg_offset)
)
SELECT 'progress' AS report_kind, msg_offset, processed, errors
FROM counted
WHERE is_accepted AND processed % 100 = 0
UNION ALL
(SELECT 'final', msg_offset, processed, errors FROM counted ORDER BY msg_offset DESC LIMIT 1)
