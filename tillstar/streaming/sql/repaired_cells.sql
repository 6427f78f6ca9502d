-- uses: record_fields, typed(message_cells), cleaned(typed_message_cells)
-- Cleaned cells with their text cut to its limit; each still tells the problem that it had.
SELECT position, field_name, coalesce(left(value, max_length), value) AS value, problem
FROM cleaned_typed_message_cells JOIN record_fields USING (field_name)
