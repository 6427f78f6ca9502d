-- uses: typed_staging
SELECT load_seq,
       (
           SELECT min(outlet_id) FROM ref_outlet outlet
           WHERE outlet.outlet_name = sale.outlet_name
               AND coalesce(outlet.outlet_city, '') = coalesce(sale.outlet_city, '')
       ) AS outlet_id,
       (SELECT calendar_id FROM ref_calendar WHERE full_date = sale_date) AS calendar_id,
       (buyer_id IN (SELECT buyer_id FROM ref_buyer)) IS TRUE AS buyer_known,
       (agent_id IN (SELECT agent_id FROM ref_agent)) IS TRUE AS agent_known,
       (item_id IN (SELECT item_id FROM ref_item)) IS TRUE AS item_known
FROM typed_staging sale
WHERE buyer_id IS NOT NULL
