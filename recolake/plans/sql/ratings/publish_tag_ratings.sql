SELECT DISTINCT tag_id, game_id, tag_kind, 1 AS rating
FROM game_links JOIN catalog_tags USING (tag_id)
WHERE link_role <> 'app'
