SELECT trans_id, quantity_sold, total_amount, full_date, year(full_date)::INT AS sale_year,
       buyer_id, buyer_country, buyer_pet_type, agent_id, agent_country,
       item_id, item_name, item_category, item_brand, item_price,
       vendor_id, vendor_name, vendor_country, outlet_id, outlet_name, outlet_city, outlet_country
FROM fact_transactions
LEFT JOIN ref_calendar USING (calendar_id)
LEFT JOIN ref_buyer USING (buyer_id)
LEFT JOIN ref_agent USING (agent_id)
LEFT JOIN ref_item USING (item_id)
LEFT JOIN ref_vendor USING (vendor_id)
LEFT JOIN ref_outlet USING (outlet_id)
