-- uses: typed_staging
SELECT source_file,
       count(*) AS staged_rows,
       count(*) - count(buyer_id) AS dropped_rows,
       count(buyer_id) AS fact_rows,
       count(buyer_id) FILTER (item_id IS NULL) AS facts_without_item,
       count(buyer_id) FILTER (outlet_name IS NULL) AS facts_without_outlet,
       count(buyer_id) FILTER (sale_date IS NULL) AS facts_without_date,
       coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS staged_amount,
       coalesce(sum(total_amount) FILTER (buyer_id IS NOT NULL), 0)::DECIMAL(22, 2) AS fact_amount
FROM typed_staging
GROUP BY ALL
