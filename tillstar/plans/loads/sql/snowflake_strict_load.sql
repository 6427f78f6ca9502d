-- uses: labelled(flawless_staging)
SELECT position AS load_seq, * EXCLUDE (position, outlet_phone)
FROM labelled_flawless_staging
WHERE buyer_id IS NOT NULL
