-- uses: typed_staging
WITH attributes AS (
    SELECT split_part(field_name, '_', 1) AS entity, field_name
    FROM record_fields
    WHERE entity IN ('buyer', 'agent', 'item', 'vendor', 'outlet')
        AND field_name NOT SIMILAR TO '.*_id|(vendor|outlet)_(name|city)'
    UNION ALL
    SELECT 'item', unnest(['pet_category', 'vendor_name', 'vendor_city'])
), members AS (
    UNPIVOT (
        SELECT position,
               buyer_id::VARCHAR AS buyer, agent_id::VARCHAR AS agent, item_id::VARCHAR AS item,
               hex(vendor_name) || '/' || coalesce(vendor_city, '') AS vendor,
               hex(outlet_name) || '/' || coalesce(outlet_city, '') AS outlet
        FROM typed_staging
    ) ON buyer, agent, item, vendor, outlet INTO NAME entity VALUE member
), compared AS (
    SELECT entity, field_name, member,
           raw_value IS DISTINCT FROM first(raw_value) OVER (
               PARTITION BY entity, field_name, member ORDER BY position
           ) AS is_overruled
    FROM members JOIN attributes USING (entity) JOIN staged_cells USING (position, field_name)
)
SELECT entity, field_name,
       count(DISTINCT member) AS member_count,
       count(DISTINCT member) FILTER (is_overruled) AS conflicting_members,
       count(*) FILTER (is_overruled) AS overruled_rows
FROM attributes LEFT JOIN compared USING (entity, field_name)
GROUP BY ALL
