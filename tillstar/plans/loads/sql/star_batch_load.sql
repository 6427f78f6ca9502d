-- uses: dim_outlet_build, dim_calendar_build
SELECT load_seq, buyer_id, agent_id, item_id, outlet_id, calendar_id, quantity_sold, total_amount
FROM typed_staging sale
LEFT JOIN dim_outlet_build outlet ON sale.outlet_name = outlet.outlet_name
    AND sale.outlet_city IS NOT DISTINCT FROM outlet.outlet_city
LEFT JOIN dim_calendar_build ON sale_date = full_date
WHERE buyer_id IS NOT NULL
