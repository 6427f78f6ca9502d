-- The buyers whose pet is predicted, each with the pet category that they bought for most often.
SELECT DISTINCT ON (buyer_id) buyer_id, nullif(buyer_pet_type, '') AS known_type, pet_category
FROM fact_transactions JOIN ref_buyer USING (buyer_id) JOIN ref_item USING (item_id)
WHERE pet_category <> ''
GROUP BY buyer_id, known_type, pet_category
ORDER BY count(*) DESC, pet_category
