-- uses: typed_staging
SELECT item_id, load_seq,
       concat_ws(',',
           if(kept.item_name IS DISTINCT FROM latest.item_name, 'item_name', NULL),
           if(kept.item_category IS DISTINCT FROM latest.item_category, 'item_category', NULL),
           if(kept.item_price IS DISTINCT FROM latest.item_price, 'item_price', NULL),
           if(kept.item_stock_qty IS DISTINCT FROM latest.item_stock_qty, 'item_stock_qty', NULL),
           if(kept.item_rating IS DISTINCT FROM latest.item_rating, 'item_rating', NULL),
           if(kept.item_reviews IS DISTINCT FROM latest.item_reviews, 'item_reviews', NULL)
       ) AS changed_fields,
       kept.item_price AS stored_price, latest.item_price AS latest_price
FROM ref_item kept
JOIN (SELECT DISTINCT ON (item_id) * FROM typed_staging ORDER BY load_seq DESC) latest
    USING (item_id)
WHERE changed_fields <> ''
