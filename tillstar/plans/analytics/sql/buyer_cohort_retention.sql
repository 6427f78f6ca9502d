WITH sales AS (
    SELECT buyer_id, total_amount, full_date,
           date_trunc('month', min(full_date) OVER (PARTITION BY buyer_id))::DATE AS cohort_month
    FROM fact_transactions JOIN ref_buyer USING (buyer_id) JOIN ref_calendar USING (calendar_id)
), cohorts AS (
    SELECT cohort_month, count(DISTINCT buyer_id) AS cohort_size FROM sales GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, full_date)::INT AS months_since,
       count(DISTINCT buyer_id) AS active_buyers, cohort_size,
       count(DISTINCT buyer_id) / cohort_size AS retention,
       sum(total_amount)::DECIMAL(22, 2) AS total_revenue
FROM sales JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
