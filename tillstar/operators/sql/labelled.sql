-- Typed records with the attributes of their members, each as the member's first record has it.
SELECT position, buyer_id, agent_id, item_id, quantity_sold, total_amount,
       if(buyer_id IS NULL, NULL, first(buyer_email) OVER buyer) AS buyer_email,
       if(agent_id IS NULL, NULL, first(agent_email) OVER agent) AS agent_email,
       if(item_id IS NULL, NULL, first(item_name) OVER item) AS item_name,
       if(item_id IS NULL, NULL, first(vendor_name) OVER item) AS vendor_name,
       if(item_id IS NULL, NULL, first(if(vendor_name IS NULL, NULL, vendor_city)) OVER item)
           AS vendor_city,
       outlet_name,
       if(outlet_name IS NULL, NULL, outlet_city) AS outlet_city,
       if(outlet_name IS NULL, NULL, first(outlet_phone) OVER outlet) AS outlet_phone,
       sale_date AS full_date
FROM $input
WINDOW buyer AS (PARTITION BY buyer_id ORDER BY position),
       agent AS (PARTITION BY agent_id ORDER BY position),
       item AS (PARTITION BY item_id ORDER BY position),
       outlet AS (PARTITION BY outlet_name, outlet_city ORDER BY position)
