-- The items that typed records name, each as its first record has it.
SELECT DISTINCT ON (item_id)
       item_id, item_name, item_category, item_price, item_stock_qty, item_weight, item_color,
       item_size, item_brand, item_material, item_description, item_rating, item_reviews,
       item_release_date, item_expiry_date, pet_category,
       vendor_name, if(vendor_name IS NULL, NULL, vendor_city) AS vendor_city, position
FROM $input
WHERE item_id IS NOT NULL
ORDER BY position
