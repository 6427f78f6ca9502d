SELECT *, rank() OVER (PARTITION BY agent_country ORDER BY total_revenue DESC) AS country_rank
FROM (
    SELECT agent_id, agent_country,
           count(trans_id) AS order_count,
           count(DISTINCT buyer_id) AS buyer_count,
           coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS total_revenue
    FROM ref_agent LEFT JOIN fact_transactions USING (agent_id)
    GROUP BY ALL
)
