-- uses: published_messages
-- The messages that a receiver keeps when all exports are chosen; arrival numbers are free.
SELECT message_no, file_name, id, sale_total_price FROM published_messages
