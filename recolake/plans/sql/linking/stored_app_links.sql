SELECT DISTINCT app_id, game_id FROM game_links WHERE link_role = 'app' AND app_id IS NOT NULL
