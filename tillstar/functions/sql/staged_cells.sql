-- One row per value in staging.
SELECT load_seq AS position, field_name, raw_value
FROM staging_sales
UNPIVOT INCLUDE NULLS (raw_value FOR field_name IN (COLUMNS(* EXCLUDE (load_seq, source_file))))
