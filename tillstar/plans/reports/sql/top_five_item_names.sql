SELECT item_name,
       sum(quantity_sold)::BIGINT AS quantity,
       sum(total_amount)::DECIMAL(22, 2) AS revenue
FROM fact_transactions JOIN ref_item USING (item_id)
GROUP BY ALL
ORDER BY revenue DESC NULLS LAST, item_name NULLS LAST
LIMIT 5
