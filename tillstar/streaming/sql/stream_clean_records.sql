-- uses: accepted_messages
SELECT * RENAME (position AS msg_offset) FROM accepted_messages
