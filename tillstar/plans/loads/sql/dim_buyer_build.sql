-- uses: typed_staging
SELECT DISTINCT ON (buyer_id)
       buyer_id, buyer_first_name, buyer_last_name, buyer_age, buyer_email, buyer_country,
       buyer_postal_code, buyer_pet_type, buyer_pet_name, buyer_pet_breed
FROM typed_staging
WHERE buyer_id IS NOT NULL
ORDER BY load_seq
