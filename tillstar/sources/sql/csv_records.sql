-- Every record of the archived exports, with its fields; record 0 is the header.
WITH dialect AS (
    SELECT '(?:"(?:[^"]|"")*"?)?[^,\n]*' AS field
), lines AS (
    SELECT file_name, field,
           regexp_extract_all(content, format('{0}(?:,{0})*\n?', field))
               .list_filter(lambda line: line NOT SIMILAR TO '(\r?\n)?') AS records
    FROM csv_files, dialect
), split AS (
    SELECT file_name, generate_subscripts(records, 1) - 1 AS record_no, unnest(records) AS record,
           field
    FROM lines
), raw AS (
    SELECT *, regexp_extract_all(',' || record, format(',({})', field), 1) AS raw_fields,
           raw_fields[-1] SIMILAR TO '"([^"]|"")*' AS is_open
    FROM split
)
SELECT file_name, record_no, is_open,
       regexp_extract_all(
           ',' || if(is_open, record, regexp_replace(record, '\r?\n$', '')),
           format(',({})', field), 1
       ).list_transform(lambda text: CASE
           WHEN text LIKE '"%' THEN regexp_extract(text, '^"((?:[^"]|"")*)', 1).replace('""', '"')
               || regexp_replace(text, '^"([^"]|"")*"?', '')
           ELSE nullif(text, '')
       END) AS fields
FROM raw
