SELECT DISTINCT game_id, link_role, tag_id, tag_name, tag_name || '##' || source_id AS twin
FROM game_links JOIN catalog_tags USING (tag_id)
