SELECT vendor_country, sum(total_amount)::DOUBLE AS total_revenue, count(*) AS order_count
FROM fact_transactions JOIN ref_item USING (item_id) JOIN ref_vendor USING (vendor_id)
GROUP BY ALL
