SELECT DISTINCT tag_id, game_id FROM game_links WHERE link_role = 'genre' AND tag_id IS NOT NULL
