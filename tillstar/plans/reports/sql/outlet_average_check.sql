SELECT outlet_id, outlet_name, outlet_country,
       count(*) AS order_count,
       sum(total_amount)::DECIMAL(22, 2) AS total_revenue,
       avg(total_amount) AS avg_transaction,
       (sum(sum(total_amount)) OVER country)::DOUBLE
           / nullif(sum(count(total_amount)) OVER country, 0) AS country_avg_transaction
FROM fact_transactions JOIN ref_outlet USING (outlet_id)
GROUP BY outlet_id, outlet_name, outlet_country
WINDOW country AS (PARTITION BY outlet_country)
