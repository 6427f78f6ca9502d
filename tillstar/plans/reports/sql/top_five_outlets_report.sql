SELECT outlet_id, outlet_name, outlet_city, outlet_country,
       sum(total_amount)::DOUBLE AS total_revenue,
       avg(total_amount) AS avg_transaction,
       count(*) AS order_count
FROM fact_transactions JOIN ref_outlet USING (outlet_id)
GROUP BY ALL
ORDER BY total_revenue DESC NULLS LAST, outlet_id
LIMIT 5
