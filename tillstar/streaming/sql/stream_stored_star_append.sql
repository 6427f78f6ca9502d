-- uses: accepted_messages
WITH matched AS (
    SELECT *,
           (
               SELECT min(outlet_id) FROM ref_outlet kept
               WHERE kept.outlet_name = sale.outlet_name
                   AND coalesce(kept.outlet_city, '') = coalesce(sale.outlet_city, '')
           ) AS stored_outlet_id,
           (
               SELECT min(vendor_id) FROM ref_vendor kept
               WHERE kept.vendor_name = sale.vendor_name
                   AND coalesce(kept.vendor_city, '') = coalesce(sale.vendor_city, '')
           ) AS stored_vendor_id
    FROM accepted_messages sale
)
SELECT position AS msg_offset, stored_outlet_id, stored_vendor_id,
       buyer_id IS NOT NULL AND buyer_id NOT IN (SELECT buyer_id FROM ref_buyer)
           AND position = min(position) OVER (PARTITION BY buyer_id) AS new_buyer,
       agent_id IS NOT NULL AND agent_id NOT IN (SELECT agent_id FROM ref_agent)
           AND position = min(position) OVER (PARTITION BY agent_id) AS new_agent,
       item_id NOT IN (SELECT item_id FROM ref_item)
           AND position = min(position) OVER (PARTITION BY item_id) AS new_item,
       outlet_name IS NOT NULL AND stored_outlet_id IS NULL
           AND position = min(position) OVER (PARTITION BY outlet_name, outlet_city) AS new_outlet,
       vendor_name IS NOT NULL AND stored_vendor_id IS NULL
           AND position = min(position) OVER (PARTITION BY vendor_name, vendor_city) AS new_vendor,
       sale_date NOT IN (SELECT full_date FROM ref_calendar)
           AND position = min(position) OVER (PARTITION BY sale_date) AS new_day
FROM matched
