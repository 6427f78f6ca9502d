-- uses: csv_records
SELECT file_name,
       coalesce(max(record_no), 0) AS record_count,
       min(record_no) FILTER (flaw IS NOT NULL) AS record_no,
       arg_min(flaw, record_no) AS reason
FROM (
    SELECT *,
           CASE WHEN is_open THEN 'quote left open'
                WHEN record_no > 0 AND len(fields) <> 50 THEN len(fields) || ' fields instead of 50'
           END AS flaw
    FROM csv_records
)
RIGHT JOIN csv_files USING (file_name)
GROUP BY file_name
