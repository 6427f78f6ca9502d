WITH items AS (
    SELECT item_id, sum(total_amount)::DECIMAL(22, 2) AS total_revenue
    FROM fact_transactions JOIN ref_item USING (item_id)
    GROUP BY ALL
    HAVING total_revenue > 0
), ranked AS (
    SELECT *, row_number() OVER best AS rank_no,
           (sum(total_revenue) OVER best)::DECIMAL(28, 2) AS cumulative_revenue,
           sum(total_revenue) OVER () AS overall
    FROM items
    WINDOW best AS (ORDER BY total_revenue DESC, item_id)
)
SELECT * EXCLUDE (overall),
       CASE WHEN (cumulative_revenue - total_revenue) * 100 < overall * 80 THEN 'A'
            WHEN (cumulative_revenue - total_revenue) * 100 < overall * 95 THEN 'B'
            ELSE 'C'
       END AS abc_class
FROM ranked
