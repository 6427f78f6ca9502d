-- uses: typed(staged_cells)
WITH commonest AS (
    SELECT DISTINCT ON (field_name) field_name, raw_value AS top_value, count(*) AS top_count
    FROM typed_staged_cells
    WHERE bare <> ''
    GROUP BY field_name, raw_value
    ORDER BY top_count DESC, top_value
)
SELECT field_name,
       count(position) - count(raw_value) AS null_count,
       count(*) FILTER (bare = '') AS blank_count,
       count(*) FILTER (bare <> '') AS filled_count,
       count(DISTINCT raw_value) FILTER (bare <> '') AS distinct_count,
       max(length(raw_value)::INT) FILTER (bare <> '') AS max_length,
       any_value(top_value) AS top_value,
       coalesce(any_value(top_count), 0) AS top_count
FROM record_fields
LEFT JOIN typed_staged_cells USING (field_name)
LEFT JOIN commonest USING (field_name)
GROUP BY field_name
