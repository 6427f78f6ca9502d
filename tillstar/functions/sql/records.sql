-- Typed cells gathered into records. The name and city of an outlet or vendor are never empty.
SELECT position, has_problem,
       cell['record_id'] AS record_id,
       cell['buyer_first_name'] AS buyer_first_name,
       cell['buyer_last_name'] AS buyer_last_name,
       cell['buyer_age']::INT AS buyer_age,
       cell['buyer_email'] AS buyer_email,
       cell['buyer_country'] AS buyer_country,
       cell['buyer_postal_code'] AS buyer_postal_code,
       cell['buyer_pet_type'] AS buyer_pet_type,
       cell['buyer_pet_name'] AS buyer_pet_name,
       cell['buyer_pet_breed'] AS buyer_pet_breed,
       cell['agent_first_name'] AS agent_first_name,
       cell['agent_last_name'] AS agent_last_name,
       cell['agent_email'] AS agent_email,
       cell['agent_country'] AS agent_country,
       cell['agent_postal_code'] AS agent_postal_code,
       cell['item_name'] AS item_name,
       cell['item_category'] AS item_category,
       cell['item_price']::DECIMAL(10, 2) AS item_price,
       cell['item_stock_qty']::INT AS item_stock_qty,
       cell['sale_date']::DATE AS sale_date,
       cell['buyer_id']::BIGINT AS buyer_id,
       cell['agent_id']::BIGINT AS agent_id,
       cell['item_id']::BIGINT AS item_id,
       cell['quantity_sold']::INT AS quantity_sold,
       cell['total_amount']::DECIMAL(12, 2) AS total_amount,
       nullif(cell['outlet_name'], '') AS outlet_name,
       cell['outlet_location'] AS outlet_location,
       nullif(cell['outlet_city'], '') AS outlet_city,
       cell['outlet_state'] AS outlet_state,
       cell['outlet_country'] AS outlet_country,
       cell['outlet_phone'] AS outlet_phone,
       cell['outlet_email'] AS outlet_email,
       cell['pet_category'] AS pet_category,
       cell['item_weight']::DECIMAL(10, 2) AS item_weight,
       cell['item_color'] AS item_color,
       cell['item_size'] AS item_size,
       cell['item_brand'] AS item_brand,
       cell['item_material'] AS item_material,
       cell['item_description'] AS item_description,
       cell['item_rating']::DECIMAL(4, 2) AS item_rating,
       cell['item_reviews']::INT AS item_reviews,
       cell['item_release_date']::DATE AS item_release_date,
       cell['item_expiry_date']::DATE AS item_expiry_date,
       nullif(cell['vendor_name'], '') AS vendor_name,
       cell['vendor_contact'] AS vendor_contact,
       cell['vendor_email'] AS vendor_email,
       cell['vendor_phone'] AS vendor_phone,
       cell['vendor_address'] AS vendor_address,
       nullif(cell['vendor_city'], '') AS vendor_city,
       cell['vendor_country'] AS vendor_country
FROM (
    SELECT position, count(problem) > 0 AS has_problem, map(list(field_name), list(value)) AS cell
    FROM $input
    GROUP BY position
)
