-- Names are within one edit if what they share at both ends leaves at most one character.
WITH folded AS (
    SELECT vendor_id,
           lower(regexp_replace(
               coalesce(COLUMNS('vendor_name|vendor_city'), ''),
               '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'
           ))
    FROM ref_vendor
), near AS (
    SELECT long.vendor_id AS node, short.vendor_id AS other
    FROM folded long JOIN folded short USING (vendor_city)
    WHERE short.vendor_name <> ''
        AND length(long.vendor_name) - length(short.vendor_name) IN (0, 1)
        AND list_bool_or([
            starts_with(short.vendor_name, left(long.vendor_name, place))
                AND ends_with(short.vendor_name, substring(long.vendor_name, place + 2))
            FOR place IN range(length(long.vendor_name))
        ])
)
SELECT node, other FROM near
UNION SELECT other, node FROM near
UNION SELECT vendor_id, vendor_id FROM ref_vendor
