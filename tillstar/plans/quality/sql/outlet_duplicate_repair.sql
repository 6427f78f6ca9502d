WITH outlets AS (
    SELECT *,
           if(outlet_name <> '',
              min(outlet_id) OVER (PARTITION BY outlet_name, nullif(outlet_city, '')),
              outlet_id) AS survivor_id
    FROM ref_outlet
)
SELECT survivor_id AS outlet_id,
       first(outlet_name ORDER BY outlets.outlet_id) AS outlet_name,
       first(outlet_city ORDER BY outlets.outlet_id) AS outlet_city,
       count(DISTINCT outlets.outlet_id) - 1 AS merged_count,
       count(trans_id) AS fact_count,
       sum(total_amount)::DECIMAL(22, 2) AS total_revenue
FROM outlets LEFT JOIN fact_transactions USING (outlet_id)
GROUP BY survivor_id
