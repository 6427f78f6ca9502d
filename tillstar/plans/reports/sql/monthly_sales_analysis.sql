SELECT year_num, month_num,
       sum(total_amount)::DOUBLE AS total_revenue,
       sum(quantity_sold)::BIGINT AS total_quantity,
       avg(total_amount) AS avg_transaction_value
FROM fact_transactions JOIN ref_calendar USING (calendar_id)
GROUP BY ALL
