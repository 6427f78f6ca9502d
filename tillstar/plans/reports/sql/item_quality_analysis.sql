SELECT item_id, item_name, item_category,
       item_rating::DOUBLE AS avg_score,
       item_reviews::BIGINT AS feedback_count,
       sum(quantity_sold)::BIGINT AS total_quantity,
       sum(total_amount)::DOUBLE AS total_revenue
FROM fact_transactions JOIN ref_item USING (item_id)
GROUP BY ALL
