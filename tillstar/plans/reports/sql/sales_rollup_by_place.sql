SELECT CASE grouping(outlet_country, outlet_city)
           WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'all'
       END AS place_level,
       outlet_country, outlet_city,
       count(*) AS order_count,
       count(DISTINCT buyer_id) AS buyer_count,
       sum(total_amount)::DECIMAL(22, 2) AS total_revenue,
       sum(total_amount)::DOUBLE / (
           SELECT nullif(sum(total_amount), 0)
           FROM fact_transactions JOIN ref_outlet USING (outlet_id)
       ) AS revenue_share
FROM fact_transactions JOIN ref_outlet USING (outlet_id)
GROUP BY ROLLUP (outlet_country, outlet_city)
HAVING count(*) > 0
