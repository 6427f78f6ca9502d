-- The 50 fields of a sales record: staging name, message name, type and longest allowed text.
SELECT field_name,
       CASE field_name
           WHEN 'record_id' THEN 'id'
           WHEN 'item_stock_qty' THEN 'product_quantity'
           WHEN 'buyer_id' THEN 'sale_customer_id'
           WHEN 'agent_id' THEN 'sale_seller_id'
           WHEN 'item_id' THEN 'sale_product_id'
           WHEN 'quantity_sold' THEN 'sale_quantity'
           WHEN 'total_amount' THEN 'sale_total_price'
           ELSE field_name.replace('buyer_', 'customer_').replace('agent_', 'seller_')
               .replace('item_', 'product_').replace('outlet_', 'store_')
               .replace('vendor_', 'supplier_')
       END AS message_name,
       CASE WHEN field_name IN ('buyer_id', 'agent_id', 'item_id') THEN 'bigint'
            WHEN field_name IN ('buyer_age', 'item_stock_qty', 'quantity_sold', 'item_reviews')
                THEN 'int'
            WHEN field_name IN ('item_price', 'item_weight') THEN 'decimal(10,2)'
            WHEN field_name = 'total_amount' THEN 'decimal(12,2)'
            WHEN field_name = 'item_rating' THEN 'decimal(4,2)'
            WHEN field_name LIKE '%date' THEN 'date'
            ELSE 'text'
       END AS kind,
       CASE WHEN kind <> 'text' OR field_name IN ('record_id', 'item_description') THEN NULL
            WHEN field_name LIKE '%postal_code' THEN 20
            WHEN field_name LIKE '%phone' OR field_name = 'item_size' THEN 50
            WHEN field_name LIKE '%email' OR field_name IN (
                'item_name', 'outlet_name', 'outlet_location', 'vendor_name', 'vendor_contact'
            ) THEN 255
            WHEN field_name = 'vendor_address' THEN 500
            ELSE 100
       END AS max_length
FROM (SELECT column_name AS field_name FROM (DESCRIBE staging_sales))
WHERE field_name NOT IN ('load_seq', 'source_file')
