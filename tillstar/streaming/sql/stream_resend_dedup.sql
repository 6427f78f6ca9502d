SELECT DISTINCT ON (payload) msg_offset, sent_at, length(payload)::INT AS payload_length
FROM sale_messages
ORDER BY msg_offset
