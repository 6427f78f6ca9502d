SELECT buyer_country AS country, count(DISTINCT buyer_id) AS buyer_count
FROM fact_transactions JOIN ref_buyer USING (buyer_id)
GROUP BY ALL
