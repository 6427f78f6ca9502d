-- uses: record_fields
-- Cells (position, field_name, raw_value) with their trimmed text, typed value and strict problem.
WITH trimmed AS (
    SELECT *, regexp_replace(raw_value, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS bare
    FROM $input JOIN record_fields USING (field_name)
), read AS (
    SELECT *,
           bare SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?' AS is_number,
           CASE WHEN kind = 'text' THEN raw_value
                WHEN kind = 'date' THEN CASE
                    WHEN bare SIMILAR TO '\d\d?/\d\d?/\d{4}' AND bare NOT LIKE '%/0000'
                    THEN try_strptime(bare, '%m/%d/%Y')::DATE::VARCHAR
                END
                WHEN is_number THEN CASE kind
                    WHEN 'int' THEN try(trunc(bare::DECIMAL(38, 18))::INT)::VARCHAR
                    WHEN 'bigint' THEN try(trunc(bare::DECIMAL(38, 18))::BIGINT)::VARCHAR
                    WHEN 'decimal(4,2)' THEN try_cast(bare AS DECIMAL(4, 2))::VARCHAR
                    WHEN 'decimal(10,2)' THEN try_cast(bare AS DECIMAL(10, 2))::VARCHAR
                    WHEN 'decimal(12,2)' THEN try_cast(bare AS DECIMAL(12, 2))::VARCHAR
                END
           END AS value
    FROM trimmed
)
SELECT *,
       CASE WHEN kind = 'text' THEN CASE WHEN length(raw_value) > max_length THEN 'too_long' END
            WHEN value IS NULL AND kind <> 'date'
                AND (is_number OR lower(bare) SIMILAR TO '[+-]?(nan|inf|infinity)')
                THEN 'out_of_range'
            WHEN value IS NULL AND bare <> '' THEN 'unreadable'
            WHEN kind IN ('int', 'bigint') AND regexp_matches(bare, '[.eE]') THEN 'not_whole'
       END AS problem
FROM read
