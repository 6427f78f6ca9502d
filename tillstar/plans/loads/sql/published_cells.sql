-- uses: csv_records, record_fields
-- One row per value that a file's header names; of equal names the last wins.
SELECT DISTINCT ON (position, field_name) position, field_name, raw_value
FROM (
    SELECT position, unnest(header.fields) AS message_name,
           generate_subscripts(header.fields, 1) AS place, unnest(data.fields) AS raw_value
    FROM (SELECT row_number() OVER (ORDER BY file_name, record_no) AS position, * FROM csv_records)
        AS data
    JOIN csv_records header USING (file_name)
    WHERE data.record_no > 0 AND header.record_no = 0
) JOIN record_fields USING (message_name)
ORDER BY place DESC
