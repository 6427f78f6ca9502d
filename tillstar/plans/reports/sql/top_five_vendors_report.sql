SELECT vendor_id, vendor_name, vendor_country,
       sum(total_amount)::DOUBLE AS total_revenue,
       avg(item_price) AS avg_item_price,
       count(*) AS order_count
FROM fact_transactions JOIN ref_item USING (item_id) JOIN ref_vendor USING (vendor_id)
GROUP BY ALL
ORDER BY total_revenue DESC NULLS LAST, vendor_id
LIMIT 5
