SELECT DISTINCT request_id, tag_id, concat(abbreviation, ' (', tag_name, ')') AS caption
FROM site_requests JOIN catalog_tags ON endpoint = 'complete_' || tag_kind
WHERE tag_kind = 'platform'
  AND (starts_with(lower(tag_name), lower(q)) OR starts_with(lower(abbreviation), lower(q)))
