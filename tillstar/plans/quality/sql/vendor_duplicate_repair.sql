WITH merged AS (
    SELECT vendor_id,
           if(vendor_name <> '',
              min(vendor_id) OVER (PARTITION BY vendor_name, coalesce(vendor_city, '')),
              vendor_id) AS survivor_id
    FROM ref_vendor
)
SELECT survivor.vendor_id, vendor_name, vendor_city,
       count(DISTINCT merged.vendor_id) - 1 AS merged_count,
       count(item_id) AS item_count
FROM merged
JOIN ref_vendor survivor ON survivor.vendor_id = survivor_id
LEFT JOIN ref_item item ON item.vendor_id = merged.vendor_id
GROUP BY ALL
