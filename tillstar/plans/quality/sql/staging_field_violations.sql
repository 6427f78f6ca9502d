-- uses: typed(staged_cells)
SELECT position AS load_seq, field_name, problem, raw_value
FROM typed_staged_cells
WHERE problem IS NOT NULL
