WITH coverage AS (
    UNPIVOT (
        SELECT total_amount,
               ref_item.item_id IS NOT NULL AS item,
               ref_buyer.buyer_id IS NOT NULL AS buyer,
               ref_outlet.outlet_id IS NOT NULL AS outlet,
               ref_calendar.calendar_id IS NOT NULL AS calendar,
               ref_vendor.vendor_id IS NOT NULL AS vendor
        FROM fact_transactions
        LEFT JOIN ref_item USING (item_id)
        LEFT JOIN ref_buyer USING (buyer_id)
        LEFT JOIN ref_outlet USING (outlet_id)
        LEFT JOIN ref_calendar USING (calendar_id)
        LEFT JOIN ref_vendor USING (vendor_id)
    ) ON item, buyer, outlet, calendar, vendor INTO NAME report_path VALUE is_covered
)
SELECT report_path,
       count(*) FILTER (is_covered) AS covered_facts,
       count(*) FILTER (NOT is_covered) AS lost_facts,
       coalesce(sum(total_amount) FILTER (is_covered), 0)::DECIMAL(22, 2) AS covered_revenue,
       coalesce(sum(total_amount) FILTER (NOT is_covered), 0)::DECIMAL(22, 2) AS lost_revenue
FROM (SELECT unnest(['item', 'buyer', 'outlet', 'calendar', 'vendor']) AS report_path)
LEFT JOIN coverage USING (report_path)
GROUP BY ALL
