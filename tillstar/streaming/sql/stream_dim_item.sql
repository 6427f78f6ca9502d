-- uses: items(accepted_messages)
SELECT * RENAME (position AS first_offset) FROM items_accepted_messages
