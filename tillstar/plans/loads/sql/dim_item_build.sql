-- uses: items(typed_staging), dim_vendor_build
SELECT item.* EXCLUDE (vendor_name, vendor_city, position), vendor_id
FROM items_typed_staging item
LEFT JOIN dim_vendor_build vendor ON item.vendor_name = vendor.vendor_name
    AND item.vendor_city IS NOT DISTINCT FROM vendor.vendor_city
