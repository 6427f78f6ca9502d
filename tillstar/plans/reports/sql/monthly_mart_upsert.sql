-- uses: typed_staging
SELECT year(full_date)::INT AS year_num, month(full_date)::INT AS month_num,
       sum(total_amount)::DOUBLE AS total_revenue,
       sum(quantity_sold)::BIGINT AS total_quantity,
       avg(total_amount) AS avg_transaction_value,
       CASE WHEN bool_and(is_new) THEN 'inserted'
            WHEN bool_or(is_new) THEN 'updated'
            ELSE 'unchanged'
       END AS row_action
FROM (
    SELECT full_date, quantity_sold, total_amount, false AS is_new
    FROM fact_transactions JOIN ref_calendar USING (calendar_id)
    UNION ALL
    SELECT sale_date, quantity_sold, total_amount, true
    FROM typed_staging
    WHERE buyer_id IS NOT NULL AND sale_date IS NOT NULL
)
GROUP BY ALL
