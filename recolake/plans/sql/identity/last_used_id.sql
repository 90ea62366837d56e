SELECT coalesce(max(id), 0) AS id
FROM (SELECT user_id AS id FROM ratings UNION ALL SELECT tag_id FROM catalog_tags)
