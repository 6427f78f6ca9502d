-- uses: typed(csv_cells), records(typed_csv_cells)
SELECT items.item_category,
       sum(total_amount)::DOUBLE AS total_revenue,
       sum(quantity_sold)::BIGINT AS total_quantity,
       count(DISTINCT item_id) AS item_count
FROM records_typed_csv_cells
JOIN (
    SELECT DISTINCT ON (item_id) item_id, item_category
    FROM records_typed_csv_cells
    ORDER BY position
) items USING (item_id)
WHERE buyer_id IS NOT NULL
GROUP BY ALL
