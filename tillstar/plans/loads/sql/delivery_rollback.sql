-- uses: typed_staging, dim_vendor_build, dim_outlet_build, dim_calendar_build
WITH remaining AS (
    SELECT * FROM typed_staging
    WHERE source_file <> (SELECT arg_min(source_file, load_seq) FROM staging_sales)
), named (entity, row_id, load_seq, detail) AS (
    SELECT 'fact', load_seq, load_seq, NULL FROM remaining WHERE buyer_id IS NOT NULL
    UNION ALL SELECT 'buyer', buyer_id, load_seq, buyer_email FROM remaining
    UNION ALL SELECT 'agent', agent_id, load_seq, agent_email FROM remaining
    UNION ALL SELECT 'item', item_id, load_seq, item_name FROM remaining
    UNION ALL SELECT 'vendor', vendor_id, load_seq, r.vendor_phone
        FROM remaining r JOIN dim_vendor_build m
            ON r.vendor_name = m.vendor_name AND r.vendor_city IS NOT DISTINCT FROM m.vendor_city
    UNION ALL SELECT 'outlet', outlet_id, load_seq, r.outlet_phone
        FROM remaining r JOIN dim_outlet_build m
            ON r.outlet_name = m.outlet_name AND r.outlet_city IS NOT DISTINCT FROM m.outlet_city
    UNION ALL SELECT 'calendar', calendar_id, load_seq, NULL
        FROM remaining JOIN dim_calendar_build ON sale_date = full_date
)
SELECT DISTINCT ON (entity, row_id) * FROM named WHERE row_id IS NOT NULL ORDER BY load_seq
