-- Each category's actual and year-ago revenue in the three months that are forecast.
WITH sales AS (
    SELECT item_category, date_trunc('month', full_date)::DATE AS month, total_amount
    FROM fact_transactions JOIN ref_item USING (item_id) JOIN ref_calendar USING (calendar_id)
), tested AS (
    SELECT *, (max(month) OVER () - to_months(unnest([0, 1, 2])))::DATE AS month_start FROM sales
)
SELECT item_category, month_start,
       coalesce(sum(total_amount) FILTER (month = month_start), 0)::DECIMAL(22, 2)
           AS actual_revenue,
       coalesce(sum(total_amount) FILTER (month = month_start - INTERVAL 1 YEAR), 0)::DECIMAL(22, 2)
           AS year_ago_revenue
FROM tested
GROUP BY ALL
