-- All amounts of each market in order, from which any quantile's true rank can be read.
SELECT outlet_country, year(full_date)::INT AS sale_year, list(total_amount ORDER BY total_amount)
FROM fact_transactions JOIN ref_outlet USING (outlet_id) JOIN ref_calendar USING (calendar_id)
WHERE total_amount IS NOT NULL
GROUP BY ALL
