-- uses: labelled(accepted_messages)
SELECT * RENAME (position AS msg_offset) FROM labelled_accepted_messages
