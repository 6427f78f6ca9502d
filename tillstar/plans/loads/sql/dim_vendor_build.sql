-- uses: typed_staging
SELECT row_number() OVER (ORDER BY vendor_name, vendor_city NULLS FIRST) AS vendor_id, *
FROM (
    SELECT DISTINCT ON (vendor_name, vendor_city) COLUMNS('^vendor_')
    FROM typed_staging
    WHERE vendor_name IS NOT NULL
    ORDER BY load_seq
)
