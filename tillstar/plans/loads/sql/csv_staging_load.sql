-- uses: csv_records
SELECT file_name, record_no,
       fields[1] AS record_id,
       fields[2] AS buyer_first_name,
       fields[3] AS buyer_last_name,
       fields[4] AS buyer_age,
       fields[5] AS buyer_email,
       fields[6] AS buyer_country,
       fields[7] AS buyer_postal_code,
       fields[8] AS buyer_pet_type,
       fields[9] AS buyer_pet_name,
       fields[10] AS buyer_pet_breed,
       fields[11] AS agent_first_name,
       fields[12] AS agent_last_name,
       fields[13] AS agent_email,
       fields[14] AS agent_country,
       fields[15] AS agent_postal_code,
       fields[16] AS item_name,
       fields[17] AS item_category,
       fields[18] AS item_price,
       fields[19] AS item_stock_qty,
       fields[20] AS sale_date,
       fields[21] AS buyer_id,
       fields[22] AS agent_id,
       fields[23] AS item_id,
       fields[24] AS quantity_sold,
       fields[25] AS total_amount,
       fields[26] AS outlet_name,
       fields[27] AS outlet_location,
       fields[28] AS outlet_city,
       fields[29] AS outlet_state,
       fields[30] AS outlet_country,
       fields[31] AS outlet_phone,
       fields[32] AS outlet_email,
       fields[33] AS pet_category,
       fields[34] AS item_weight,
       fields[35] AS item_color,
       fields[36] AS item_size,
       fields[37] AS item_brand,
       fields[38] AS item_material,
       fields[39] AS item_description,
       fields[40] AS item_rating,
       fields[41] AS item_reviews,
       fields[42] AS item_release_date,
       fields[43] AS item_expiry_date,
       fields[44] AS vendor_name,
       fields[45] AS vendor_contact,
       fields[46] AS vendor_email,
       fields[47] AS vendor_phone,
       fields[48] AS vendor_address,
       fields[49] AS vendor_city,
       fields[50] AS vendor_country
FROM csv_records
WHERE record_no > 0 AND file_name NOT IN (
    SELECT file_name FROM csv_records WHERE is_open OR (record_no > 0 AND len(fields) <> 50)
)
