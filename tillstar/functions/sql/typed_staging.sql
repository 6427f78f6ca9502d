-- uses: typed(staged_cells), records(typed_staged_cells)
-- Staging, typed leniently.
SELECT load_seq, source_file, typed.*
FROM records_typed_staged_cells typed JOIN staging_sales ON load_seq = position
