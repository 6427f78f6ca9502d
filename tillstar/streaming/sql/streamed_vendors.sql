-- uses: accepted_messages
-- The vendors that the stream creates. Their ids depend on the batches and are not stated here.
SELECT DISTINCT ON (vendor_name, vendor_city) COLUMNS('^vendor_'), position AS first_offset
FROM accepted_messages
WHERE vendor_name IS NOT NULL
ORDER BY position
