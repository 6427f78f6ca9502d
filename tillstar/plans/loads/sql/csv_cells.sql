-- uses: csv_staging_load
-- One row per value of the files that load.
SELECT position, field_name, raw_value
FROM (
    SELECT row_number() OVER (ORDER BY file_name, record_no) AS position,
           * EXCLUDE (file_name, record_no)
    FROM csv_staging_load
)
UNPIVOT INCLUDE NULLS (raw_value FOR field_name IN (COLUMNS(* EXCLUDE (position))))
