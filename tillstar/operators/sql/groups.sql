-- The connected groups of symmetric links (node, other), in which each node is linked to itself.
WITH RECURSIVE lowest (node, group_id) USING KEY (node) AS (
    SELECT node, min(other) FROM $input GROUP BY node
    UNION ALL
    SELECT link.node, min(changed.group_id)
    FROM lowest changed
    JOIN $input link ON link.other = changed.node
    JOIN recurring.lowest own ON own.node = link.node
    WHERE changed.group_id < own.group_id
    GROUP BY link.node
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM lowest
