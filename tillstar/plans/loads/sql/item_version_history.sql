-- uses: typed_staging
WITH dated AS (
    SELECT * FROM typed_staging WHERE item_id IS NOT NULL AND sale_date IS NOT NULL
), states AS (
    SELECT DISTINCT ON (item_id, sale_date)
           item_id, sale_date, item_name, item_category, item_price,
           to_json([item_name, item_category, item_price::VARCHAR]) AS state
    FROM dated
    ORDER BY load_seq DESC
), starts AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY item_id ORDER BY sale_date)
), versions AS (
    SELECT item_id, (row_number() OVER by_date)::INT AS version_no,
           item_name, item_category, item_price,
           sale_date AS valid_from, lead(sale_date) OVER by_date AS valid_to
    FROM starts
    WINDOW by_date AS (PARTITION BY item_id ORDER BY sale_date)
)
SELECT versions.*, count(buyer_id) AS sales_count,
       coalesce(sum(total_amount) FILTER (buyer_id IS NOT NULL), 0)::DECIMAL(22, 2) AS total_revenue
FROM dated ASOF JOIN versions ON dated.item_id = versions.item_id AND sale_date >= valid_from
GROUP BY ALL
