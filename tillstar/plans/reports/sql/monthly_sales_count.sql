SELECT year_num, month_num,
       count(*) AS sales_count,
       sum(total_amount)::DECIMAL(22, 2) AS total_revenue
FROM fact_transactions JOIN ref_calendar USING (calendar_id)
GROUP BY ALL
