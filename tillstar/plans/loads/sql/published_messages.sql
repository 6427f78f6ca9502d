-- uses: csv_records
-- The published messages with five of their values. The spacing of a payload is not stated here.
WITH named AS (
    SELECT file_name, data.record_no,
           row_number() OVER (ORDER BY file_name, data.record_no) AS message_no,
           list_reverse(header.fields) AS names,
           list_reverse(list_resize(
               data.fields.list_transform(lambda text: coalesce(text, '')), len(header.fields)
           )) AS texts
    FROM csv_records data JOIN csv_records header USING (file_name)
    WHERE data.record_no > 0 AND header.record_no = 0
)
SELECT file_name, record_no, message_no,
       texts[list_position(names, 'id')] AS id,
       texts[list_position(names, 'customer_first_name')] AS customer_first_name,
       texts[list_position(names, 'sale_total_price')] AS sale_total_price,
       texts[list_position(names, 'product_description')] AS product_description,
       texts[list_position(names, 'supplier_country')] AS supplier_country
FROM named
