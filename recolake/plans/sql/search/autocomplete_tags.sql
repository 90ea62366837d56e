SELECT DISTINCT request_id, tag_id, tag_name
FROM site_requests JOIN catalog_tags ON endpoint = 'complete_' || tag_kind
WHERE tag_kind IN ('genre', 'company', 'franchise', 'theme')
  AND starts_with(lower(tag_name), lower(q))
