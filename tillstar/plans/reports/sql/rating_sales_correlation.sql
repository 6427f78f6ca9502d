-- uses: item_quality_analysis
SELECT count(*) AS item_count,
       nullif(corr(avg_score, total_quantity), 'NaN') AS quantity_correlation,
       nullif(corr(avg_score, total_revenue), 'NaN') AS revenue_correlation
FROM item_quality_analysis
WHERE avg_score IS NOT NULL
