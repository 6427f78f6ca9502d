WITH sales AS (
    SELECT unnest(['month', 'quarter', 'year']) AS grain, unnest([1, 3, 12]) AS month_count,
           full_date, total_amount
    FROM fact_transactions JOIN ref_calendar USING (calendar_id)
), periods AS (
    SELECT grain, month_count, date_trunc(grain, full_date)::DATE AS period_start,
           sum(total_amount)::DECIMAL(22, 2) AS revenue
    FROM sales
    GROUP BY ALL
)
SELECT this.grain, this.period_start, this.revenue,
       previous.revenue AS previous_revenue,
       year_ago.revenue AS year_ago_revenue,
       (this.revenue - previous.revenue)::DECIMAL(23, 2) AS revenue_change,
       this.revenue::DOUBLE / nullif(previous.revenue, 0) AS previous_ratio,
       this.revenue::DOUBLE / nullif(year_ago.revenue, 0) AS year_ago_ratio
FROM periods this
LEFT JOIN periods previous ON previous.grain = this.grain
    AND previous.period_start = this.period_start - to_months(this.month_count)
LEFT JOIN periods year_ago ON year_ago.grain = this.grain
    AND year_ago.period_start = this.period_start - to_months(12)
