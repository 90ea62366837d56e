-- uses: staff_entries
SELECT entity,
       object ->> '$.id' AS entity_ref,
       object ->> '$.name' AS entity_name,
       object ->> '$.api_detail_url' AS api_url,
       CASE WHEN entity = 'game' THEN object ->> '$.site_detail_url' END AS site_url
FROM (
    SELECT file_id, entry_no, 'game' AS entity, entry -> '$.game' AS object FROM staff_entries
    UNION ALL
    SELECT file_id, entry_no, 'release', entry -> '$.release' FROM staff_entries
)
WHERE entity_ref IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY entity, entity_ref ORDER BY file_id, entry_no) = 1
