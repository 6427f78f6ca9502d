SELECT buyer_id,
       concat_ws(' ', buyer_first_name, buyer_last_name) AS full_name,
       buyer_country AS country,
       sum(total_amount)::DOUBLE AS total_spent,
       avg(total_amount) AS avg_transaction,
       count(*) AS order_count
FROM fact_transactions JOIN ref_buyer USING (buyer_id)
GROUP BY ALL
ORDER BY total_spent DESC NULLS LAST, buyer_id
LIMIT 10
