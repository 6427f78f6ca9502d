-- uses: typed(message_cells), cleaned(typed_message_cells), records(cleaned_typed_message_cells)
SELECT * EXCLUDE (has_problem)
FROM records_cleaned_typed_message_cells
WHERE NOT has_problem AND item_id IS NOT NULL AND sale_date IS NOT NULL
