-- Each message with what is wrong with its JSON, if anything.
WITH parsed AS (
    SELECT msg_offset,
           regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g') AS skeleton,
           if(json_valid(payload) AND NOT regexp_matches(skeleton, '(?i)nan|inf|,\s*[\]}]'),
              payload, NULL) AS body
    FROM sale_messages
)
SELECT msg_offset, body,
       CASE WHEN body IS NULL OR len(json_keys(body)) > list_unique(json_keys(body))
                THEN 'malformed'
            WHEN json(body)::VARCHAR IN ('{}', '[]', '""', 'null', 'false')
                OR try_cast(body AS DOUBLE) = 0 THEN 'empty'
            WHEN json_type(body) <> 'OBJECT' THEN 'not_object'
       END AS shape
FROM parsed
