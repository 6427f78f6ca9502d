-- uses: typed_staging
SELECT row_number() OVER (ORDER BY outlet_name, outlet_city NULLS FIRST) AS outlet_id, *
FROM (
    SELECT DISTINCT ON (outlet_name, outlet_city) COLUMNS('^outlet_')
    FROM typed_staging
    WHERE outlet_name IS NOT NULL
    ORDER BY load_seq
)
