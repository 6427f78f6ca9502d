WITH uses AS (
    SELECT key_column, id, 1 AS uses, 0 AS members
    FROM fact_transactions
    UNPIVOT INCLUDE NULLS (
        id FOR key_column IN (buyer_id, agent_id, item_id, outlet_id, calendar_id)
    )
    UNION ALL SELECT 'vendor_id', vendor_id, 1, 0 FROM ref_item
    UNION ALL SELECT 'buyer_id', buyer_id, 0, 1 FROM ref_buyer
    UNION ALL SELECT 'agent_id', agent_id, 0, 1 FROM ref_agent
    UNION ALL SELECT 'item_id', item_id, 0, 1 FROM ref_item
    UNION ALL SELECT 'outlet_id', outlet_id, 0, 1 FROM ref_outlet
    UNION ALL SELECT 'calendar_id', calendar_id, 0, 1 FROM ref_calendar
    UNION ALL SELECT 'vendor_id', vendor_id, 0, 1 FROM ref_vendor
    UNION ALL
    SELECT unnest(['buyer', 'agent', 'item', 'outlet', 'calendar', 'vendor']) || '_id', NULL, 0, 0
), ids AS (
    SELECT key_column, id, sum(uses) AS uses, sum(members) > 0 AS is_member FROM uses GROUP BY ALL
)
SELECT if(key_column = 'vendor_id', 'ref_item', 'fact_transactions') AS child_table, key_column,
       sum(uses)::BIGINT AS row_count,
       sum(if(id IS NULL, uses, 0))::BIGINT AS null_rows,
       sum(if(id IS NULL OR is_member, 0, uses))::BIGINT AS orphan_rows,
       count(id) FILTER (NOT is_member) AS orphan_keys,
       count(id) FILTER (uses = 0) AS unused_members
FROM ids
GROUP BY key_column
