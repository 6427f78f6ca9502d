-- The three measures by which buyers are segmented.
SELECT buyer_id,
       (max(max(full_date)) OVER () - max(full_date))::INT AS recency_days,
       count(*) AS order_count,
       coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS total_spent
FROM fact_transactions JOIN ref_buyer USING (buyer_id) JOIN ref_calendar USING (calendar_id)
GROUP BY buyer_id
