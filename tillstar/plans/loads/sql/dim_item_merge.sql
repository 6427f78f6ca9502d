-- uses: items(typed_staging), dim_vendor_merge
SELECT *, false AS is_new FROM ref_item
UNION ALL
SELECT item.* EXCLUDE (vendor_name, vendor_city, position),
       (
           SELECT min(vendor_id) FROM dim_vendor_merge vendor
           WHERE vendor.vendor_name = item.vendor_name
               AND coalesce(vendor.vendor_city, '') = coalesce(item.vendor_city, '')
       ),
       true
FROM items_typed_staging item ANTI JOIN ref_item USING (item_id)
