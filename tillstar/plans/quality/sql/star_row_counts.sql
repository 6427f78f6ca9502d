SELECT 'fact_transactions' AS table_name, count(*) AS row_count FROM fact_transactions
UNION ALL SELECT 'ref_vendor', count(*) FROM ref_vendor
UNION ALL SELECT 'ref_item', count(*) FROM ref_item
UNION ALL SELECT 'ref_buyer', count(*) FROM ref_buyer
UNION ALL SELECT 'ref_agent', count(*) FROM ref_agent
UNION ALL SELECT 'ref_outlet', count(*) FROM ref_outlet
UNION ALL SELECT 'ref_calendar', count(*) FROM ref_calendar
