SELECT item_category,
       count(*) AS item_count,
       count(item_rating) AS rated_count,
       avg(item_rating) AS avg_rating,
       sum(item_reviews)::BIGINT AS total_reviews
FROM ref_item SEMI JOIN fact_transactions USING (item_id)
GROUP BY ALL
