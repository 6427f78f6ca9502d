-- uses: top_ten_items_report, revenue_by_item_group, item_quality_analysis
-- uses: top_ten_buyers_report, buyers_by_country_report
-- uses: monthly_sales_analysis, yearly_sales_analysis
-- uses: top_five_outlets_report, outlets_by_city_report
-- uses: top_five_vendors_report, vendors_by_country_report
SELECT 'top_ten_items_report' AS mart_name, count(*) AS row_count,
       sum(total_revenue) AS measure_total
FROM top_ten_items_report
UNION ALL
SELECT 'revenue_by_item_group', count(*), sum(total_revenue) FROM revenue_by_item_group
UNION ALL
SELECT 'item_quality_analysis', count(*), sum(total_revenue) FROM item_quality_analysis
UNION ALL
SELECT 'top_ten_buyers_report', count(*), sum(total_spent) FROM top_ten_buyers_report
UNION ALL
SELECT 'buyers_by_country_report', count(*), sum(buyer_count) FROM buyers_by_country_report
UNION ALL
SELECT 'monthly_sales_analysis', count(*), sum(total_revenue) FROM monthly_sales_analysis
UNION ALL
SELECT 'yearly_sales_analysis', count(*), sum(total_revenue) FROM yearly_sales_analysis
UNION ALL
SELECT 'top_five_outlets_report', count(*), sum(total_revenue) FROM top_five_outlets_report
UNION ALL
SELECT 'outlets_by_city_report', count(*), sum(total_revenue) FROM outlets_by_city_report
UNION ALL
SELECT 'top_five_vendors_report', count(*), sum(total_revenue) FROM top_five_vendors_report
UNION ALL
SELECT 'vendors_by_country_report', count(*), sum(total_revenue) FROM vendors_by_country_report
