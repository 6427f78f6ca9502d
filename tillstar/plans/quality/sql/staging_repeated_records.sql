SELECT first_load_seq, last_load_seq, record_id, copies, file_count
FROM (
    SELECT * EXCLUDE (load_seq, source_file),
           min(load_seq) AS first_load_seq, max(load_seq) AS last_load_seq,
           count(*) AS copies, count(DISTINCT source_file) AS file_count
    FROM staging_sales
    GROUP BY ALL
)
WHERE copies > 1
