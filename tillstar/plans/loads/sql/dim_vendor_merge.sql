-- uses: dim_vendor_build
SELECT *, false AS is_new FROM ref_vendor
UNION ALL
SELECT (SELECT coalesce(max(vendor_id), 0) FROM ref_vendor)
           + row_number() OVER (ORDER BY staged.vendor_id),
       staged.* EXCLUDE (vendor_id), true
FROM dim_vendor_build staged
ANTI JOIN ref_vendor kept ON staged.vendor_name = kept.vendor_name
    AND coalesce(staged.vendor_city, '') = coalesce(kept.vendor_city, '')
