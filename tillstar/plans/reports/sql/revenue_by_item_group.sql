SELECT item_category,
       sum(total_amount)::DOUBLE AS total_revenue,
       sum(quantity_sold)::BIGINT AS total_quantity,
       count(DISTINCT item_id) AS item_count
FROM fact_transactions JOIN ref_item USING (item_id)
GROUP BY ALL
