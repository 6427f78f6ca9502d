WITH keys (table_name, key_kind, copies) AS (
    SELECT 'fact_transactions', 'primary', count(*) FROM fact_transactions GROUP BY trans_id
    UNION ALL SELECT 'ref_vendor', 'primary', count(*) FROM ref_vendor GROUP BY vendor_id
    UNION ALL SELECT 'ref_item', 'primary', count(*) FROM ref_item GROUP BY item_id
    UNION ALL SELECT 'ref_buyer', 'primary', count(*) FROM ref_buyer GROUP BY buyer_id
    UNION ALL SELECT 'ref_agent', 'primary', count(*) FROM ref_agent GROUP BY agent_id
    UNION ALL SELECT 'ref_outlet', 'primary', count(*) FROM ref_outlet GROUP BY outlet_id
    UNION ALL SELECT 'ref_calendar', 'primary', count(*) FROM ref_calendar GROUP BY calendar_id
    UNION ALL SELECT 'ref_calendar', 'natural', count(*) FROM ref_calendar GROUP BY full_date
    UNION ALL SELECT 'ref_vendor', 'natural', count(*) FROM ref_vendor
        GROUP BY vendor_name, nullif(vendor_city, '')
    UNION ALL SELECT 'ref_outlet', 'natural', count(*) FROM ref_outlet
        GROUP BY outlet_name, nullif(outlet_city, '')
    UNION ALL SELECT 'fact_transactions', 'natural', count(*) FROM fact_transactions
        GROUP BY buyer_id, agent_id, item_id, outlet_id, calendar_id, quantity_sold, total_amount
), audited (table_name, key_kind) AS (
    SELECT unnest(['ref_item', 'ref_buyer', 'ref_agent']), 'primary'
    UNION ALL
    SELECT unnest(['fact_transactions', 'ref_vendor', 'ref_outlet', 'ref_calendar']), key_kind
    FROM (VALUES ('primary'), ('natural')) kinds (key_kind)
)
SELECT table_name, key_kind,
       coalesce(sum(copies), 0)::BIGINT AS row_count,
       count(copies) AS distinct_keys,
       count(*) FILTER (copies > 1) AS repeated_keys,
       coalesce(max(copies), 0) AS max_copies
FROM audited LEFT JOIN keys USING (table_name, key_kind)
GROUP BY ALL
