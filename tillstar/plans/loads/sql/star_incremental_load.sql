-- uses: dim_item_merge, dim_buyer_merge, dim_agent_build, dim_outlet_build, dim_calendar_build
-- uses: star_row_counts
SELECT table_name, row_count AS rows_before, rows_added, row_count + rows_added AS rows_after
FROM star_row_counts
JOIN (
    SELECT 'fact_transactions' AS table_name, count(buyer_id) AS rows_added FROM typed_staging
    UNION ALL
    SELECT 'ref_vendor', count(*) FROM dim_vendor_merge WHERE is_new
    UNION ALL
    SELECT 'ref_item', count(*) FROM dim_item_merge WHERE is_new
    UNION ALL
    SELECT 'ref_buyer', count(*) FROM dim_buyer_merge WHERE is_new
    UNION ALL
    SELECT 'ref_agent', count(*) FROM dim_agent_build ANTI JOIN ref_agent USING (agent_id)
    UNION ALL
    SELECT 'ref_calendar', count(*) FROM dim_calendar_build ANTI JOIN ref_calendar USING (full_date)
    UNION ALL
    SELECT 'ref_outlet', count(*)
    FROM dim_outlet_build staged
    ANTI JOIN ref_outlet kept ON staged.outlet_name = kept.outlet_name
        AND coalesce(staged.outlet_city, '') = coalesce(kept.outlet_city, '')
) USING (table_name)
