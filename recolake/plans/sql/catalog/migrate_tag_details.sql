-- uses: saved_json
SELECT tag_id, tag_kind, source_id, tag_name,
       CASE WHEN file_id IS NULL THEN site_url
            WHEN tag_kind <> 'age_rating' THEN results ->> '$.site_detail_url' END AS site_url,
       CASE WHEN tag_kind IN ('concept', 'franchise', 'genre', 'platform')
            THEN results ->> '$.deck' END AS deck,
       CASE WHEN file_id IS NULL THEN abbreviation
            WHEN tag_kind = 'platform' THEN results ->> '$.abbreviation' END AS abbreviation
FROM catalog_tags
LEFT JOIN (SELECT * FROM saved_json WHERE file_kind = 'tag' AND json_type(results) = 'OBJECT')
    ON file_path = 'tags/' || tag_kind || '/' || source_id || '.json'
QUALIFY row_number() OVER (PARTITION BY tag_id ORDER BY file_id DESC) = 1
