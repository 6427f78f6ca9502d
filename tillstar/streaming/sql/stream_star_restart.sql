-- uses: accepted_messages
SELECT table_name, row_count,
       if(table_name = 'fact_sales', quantity, NULL)::BIGINT AS total_quantity,
       if(table_name = 'fact_sales', amount, NULL)::DECIMAL(22, 2) AS total_amount
FROM (
    SELECT sum(quantity_sold) AS quantity, sum(total_amount) AS amount,
           count(*) AS fact_sales,
           (SELECT count(*) FROM sale_messages) - count(*) AS quarantine,
           count(DISTINCT buyer_id) AS dim_buyer,
           count(DISTINCT agent_id) AS dim_agent,
           count(DISTINCT item_id) AS dim_item,
           count(DISTINCT (vendor_name, vendor_city)) FILTER (vendor_name <> '') AS dim_vendor,
           count(DISTINCT (outlet_name, outlet_city)) FILTER (outlet_name <> '') AS dim_outlet,
           count(DISTINCT sale_date) AS dim_calendar
    FROM accepted_messages
)
UNPIVOT (row_count FOR table_name IN (COLUMNS(* EXCLUDE (quantity, amount))))
