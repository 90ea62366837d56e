-- uses: stored_app_links, link_equal_titles, link_similar_titles
SELECT app_id, game_id, 'stored' AS match_method, 1 AS tier FROM stored_app_links
UNION ALL
SELECT app_id, game_id, 'equal', 2 FROM link_equal_titles
UNION ALL
SELECT app_id, game_id, match_method, 3 FROM link_similar_titles
