SELECT vendor_id, vendor_name, vendor_country,
       count(*) AS item_count,
       avg(item_price) AS avg_item_price
FROM ref_vendor JOIN ref_item USING (vendor_id)
GROUP BY ALL
