-- uses: groups(buyer_links)
SELECT * RENAME (node AS buyer_id) FROM groups_buyer_links
