-- uses: records(repaired_cells)
WITH sales AS (
    SELECT position AS msg_offset, has_problem, buyer_id, item_id, quantity_sold, total_amount,
           if(buyer_id IS NULL, NULL, first(buyer_postal_code) OVER buyer) AS buyer_postal_code,
           first(item_name) OVER item AS item_name,
           sale_date AS full_date
    FROM records_repaired_cells
    WHERE item_id IS NOT NULL AND sale_date IS NOT NULL
    WINDOW buyer AS (PARTITION BY buyer_id ORDER BY has_problem, position),
           item AS (PARTITION BY item_id ORDER BY has_problem, position)
)
SELECT msg_offset, has_problem IS TRUE AS recovered, sales.* EXCLUDE (msg_offset, has_problem)
FROM sale_messages LEFT JOIN sales USING (msg_offset)
WHERE has_problem IS NOT FALSE
