SELECT buyer_id, buyer_country AS country,
       count(*) AS order_count,
       sum(total_amount)::DECIMAL(22, 2) AS total_spent,
       avg(total_amount) AS avg_transaction
FROM fact_transactions JOIN ref_buyer USING (buyer_id)
GROUP BY ALL
