-- uses: shaped_messages, record_fields
-- One row per known key of every message that is a JSON object.
SELECT msg_offset AS position, field_name, raw_value
FROM (
    SELECT msg_offset, unnest(json_keys(body)) AS message_name,
           unnest(json_extract_string(body, '$.*')) AS raw_value
    FROM shaped_messages
    WHERE shape IS NULL
) JOIN record_fields USING (message_name)
