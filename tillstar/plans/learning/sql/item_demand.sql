-- The rows that the demand regression is fitted to: a constant, three features and the target.
SELECT 1.0::DOUBLE AS intercept, item_rating::DOUBLE AS rating,
       ln(1 + item_reviews::DOUBLE) AS log_reviews, ln(1 + item_price::DOUBLE) AS log_price,
       ln(1 + greatest(coalesce(units, 0), 0)) AS log_units
FROM ref_item
LEFT JOIN (SELECT item_id, sum(quantity_sold) AS units FROM fact_transactions GROUP BY item_id)
    USING (item_id)
WHERE item_rating IS NOT NULL AND item_reviews >= 0 AND item_price >= 0
