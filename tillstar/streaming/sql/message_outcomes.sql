-- uses: accepted_messages
-- The outcome of each message. The wording of its status line is not stated here.
SELECT msg_offset,
       CASE WHEN shape IS NOT NULL THEN shape
            WHEN has_problem THEN 'over_limit'
            WHEN item_id IS NULL OR sale_date IS NULL THEN 'missing_key'
            ELSE 'ok'
       END AS outcome,
       if(outcome = 'ok', body ->> 'id', NULL) AS record_id
FROM shaped_messages LEFT JOIN records_cleaned_typed_message_cells ON position = msg_offset
