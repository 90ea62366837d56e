-- uses: tag_mentions, last_used_id
SELECT tag_kind, source_id, tag_id, tag_name, abbreviation, api_url, site_url, false AS added
FROM catalog_tags
UNION ALL
SELECT tag_kind, source_id,
       (SELECT id FROM last_used_id) + row_number() OVER (ORDER BY tag_kind, source_id),
       tag_name,
       CASE WHEN tag_kind = 'platform' THEN element ->> '$.abbreviation' END,
       CASE WHEN link_role = 'publisher'
            THEN replace(element ->> '$.api_detail_url', 'publisher', 'company')
            ELSE element ->> '$.api_detail_url' END,
       element ->> '$.site_detail_url',
       true
FROM (
    SELECT *
    FROM tag_mentions ANTI JOIN catalog_tags USING (tag_kind, source_id)
    QUALIFY row_number()
        OVER (PARTITION BY tag_kind, source_id ORDER BY file_id, link_role, place) = 1
)
