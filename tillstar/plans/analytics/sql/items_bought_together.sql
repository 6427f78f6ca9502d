WITH contents AS (
    SELECT DISTINCT [buyer_id, outlet_id, calendar_id] AS visit, item_id
    FROM fact_transactions
    WHERE COLUMNS(['buyer_id', 'outlet_id', 'calendar_id', 'item_id']) IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS visits FROM contents
)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS pair_visits,
       a.visits AS visits_a, b.visits AS visits_b,
       count(*) * (SELECT count(DISTINCT visit) FROM contents) / (a.visits * b.visits) AS lift
FROM counted a JOIN counted b ON a.visit = b.visit AND a.item_id < b.item_id
GROUP BY a.item_id, b.item_id, a.visits, b.visits
HAVING count(*) > 1
