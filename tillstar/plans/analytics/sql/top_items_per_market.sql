SELECT outlet_country, sale_year,
       (row_number() OVER (
           PARTITION BY outlet_country, sale_year ORDER BY total_quantity DESC NULLS LAST, item_id
       ))::INT AS rank_no,
       item_id, item_name, total_quantity, total_revenue
FROM (
    SELECT outlet_country, year(full_date)::INT AS sale_year, item_id, item_name,
           sum(quantity_sold)::BIGINT AS total_quantity,
           sum(total_amount)::DECIMAL(22, 2) AS total_revenue
    FROM fact_transactions
    JOIN ref_item USING (item_id)
    JOIN ref_outlet USING (outlet_id)
    JOIN ref_calendar USING (calendar_id)
    GROUP BY ALL
)
QUALIFY rank_no <= 10
