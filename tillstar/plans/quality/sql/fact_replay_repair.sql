SELECT *
FROM fact_transactions
QUALIFY trans_id > min(trans_id) OVER (
    PARTITION BY buyer_id, agent_id, item_id, outlet_id, calendar_id, quantity_sold, total_amount
)
