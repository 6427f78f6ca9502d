-- uses: typed_staging, cleaned(typed_staged_cells)
SELECT source_file,
       count(*) FILTER (in_batch AND in_stream) AS in_both,
       count(*) FILTER (in_batch AND NOT in_stream) AS batch_only,
       count(*) FILTER (NOT in_batch AND in_stream) AS stream_only,
       count(*) FILTER (NOT in_batch AND NOT in_stream) AS in_neither,
       coalesce(sum(total_amount) FILTER (in_batch), 0)::DECIMAL(22, 2) AS batch_revenue,
       coalesce(sum(total_amount) FILTER (in_stream), 0)::DECIMAL(22, 2) AS stream_revenue
FROM (
    SELECT source_file, total_amount,
           buyer_id IS NOT NULL AS in_batch,
           coalesce(item_id, 0) <> 0 AND sale_date IS NOT NULL AND position NOT IN (
               SELECT position FROM cleaned_typed_staged_cells WHERE problem IS NOT NULL
           ) AS in_stream
    FROM typed_staging
)
GROUP BY ALL
