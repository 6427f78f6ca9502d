-- uses: item_quality_analysis
SELECT (row_number() OVER (ORDER BY avg_score DESC NULLS LAST, item_id))::INT AS rank_no, *
FROM item_quality_analysis
QUALIFY rank_no <= 10
