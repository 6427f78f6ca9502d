-- uses: item_quality_analysis
SELECT item_id, item_name, item_category, total_quantity, total_revenue, avg_score, feedback_count
FROM item_quality_analysis
ORDER BY total_quantity DESC NULLS LAST, item_id
LIMIT 10
