WITH days AS (
    SELECT outlet_id, full_date, coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS day_revenue
    FROM fact_transactions JOIN ref_outlet USING (outlet_id) JOIN ref_calendar USING (calendar_id)
    GROUP BY ALL
)
SELECT *,
       (sum(day_revenue) OVER (outlet RANGE INTERVAL 6 DAYS PRECEDING))::DECIMAL(22, 2)
           AS revenue_7d,
       (sum(day_revenue) OVER (outlet RANGE INTERVAL 27 DAYS PRECEDING))::DECIMAL(22, 2)
           AS revenue_28d,
       (sum(day_revenue) OVER outlet_year)::DECIMAL(22, 2) AS revenue_ytd
FROM days
WINDOW outlet AS (PARTITION BY outlet_id ORDER BY full_date),
       outlet_year AS (PARTITION BY outlet_id, year(full_date) ORDER BY full_date)
