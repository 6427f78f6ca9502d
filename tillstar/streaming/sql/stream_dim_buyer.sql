-- uses: accepted_messages
SELECT DISTINCT ON (buyer_id)
       buyer_id, buyer_first_name, buyer_last_name, buyer_age, buyer_email, buyer_country,
       buyer_postal_code, buyer_pet_type, buyer_pet_name, buyer_pet_breed, position AS first_offset
FROM accepted_messages
WHERE buyer_id IS NOT NULL
ORDER BY position
