WITH folded AS (
    SELECT buyer_id,
           nullif(lower(regexp_replace(
               COLUMNS('email|first_name|last_name|postal_code'),
               '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'
           )), '')
    FROM ref_buyer
), hubs AS (
    SELECT buyer_id, buyer_id AS hub FROM ref_buyer
    UNION
    SELECT buyer_id, min(buyer_id) OVER (PARTITION BY buyer_email)
    FROM folded
    WHERE buyer_email IS NOT NULL
    UNION
    SELECT buyer_id,
           min(buyer_id) OVER (PARTITION BY buyer_first_name, buyer_last_name, buyer_postal_code)
    FROM folded
    WHERE buyer_first_name || buyer_last_name || buyer_postal_code IS NOT NULL
)
SELECT buyer_id AS node, hub AS other FROM hubs UNION SELECT hub, buyer_id FROM hubs
