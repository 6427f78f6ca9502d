-- Typed cells under the stream's rules: text trimmed and cut, no zero ids, only limits a problem.
SELECT position, field_name,
       CASE WHEN kind = 'text' THEN nullif(left(bare, 500), '')
            WHEN kind = 'bigint' THEN nullif(value, '0')
            ELSE value
       END AS value,
       CASE WHEN problem = 'out_of_range' OR length(left(bare, 500)) > max_length
            THEN 'over_limit'
       END AS problem
FROM $input
