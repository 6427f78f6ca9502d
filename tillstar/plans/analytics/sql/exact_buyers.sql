-- The exact distinct buyers that the sketches estimate.
SELECT buyer_country AS country, grain,
       CASE grain
           WHEN 'month' THEN date_trunc('month', full_date)
           WHEN 'year' THEN date_trunc('year', full_date)
       END::DATE AS period_start,
       count(*) AS order_count,
       count(DISTINCT buyer_id) AS buyer_count
FROM (SELECT *, unnest(['month', 'year', 'all']) AS grain FROM fact_transactions)
JOIN ref_buyer USING (buyer_id)
JOIN ref_calendar USING (calendar_id)
GROUP BY ALL
