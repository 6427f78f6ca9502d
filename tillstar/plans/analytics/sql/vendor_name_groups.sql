-- uses: groups(vendor_links)
SELECT node AS vendor_id, group_id, group_size,
       coalesce(sum(revenue) OVER (PARTITION BY group_id), 0)::DECIMAL(22, 2) AS group_revenue
FROM groups_vendor_links
LEFT JOIN (
    SELECT vendor_id AS node, sum(total_amount) AS revenue
    FROM fact_transactions JOIN ref_item USING (item_id)
    GROUP BY ALL
) USING (node)
