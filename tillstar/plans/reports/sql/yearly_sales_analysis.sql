SELECT year_num,
       sum(total_amount)::DOUBLE AS total_revenue,
       sum(quantity_sold)::BIGINT AS total_quantity
FROM fact_transactions JOIN ref_calendar USING (calendar_id)
GROUP BY ALL
