SELECT outlet_city, outlet_country,
       sum(total_amount)::DOUBLE AS total_revenue,
       count(*) AS order_count
FROM fact_transactions JOIN ref_outlet USING (outlet_id)
GROUP BY ALL
