-- uses: library_elements, stored_app_links
SELECT app_id, list(game_id ORDER BY game_id) AS game_ids
FROM stored_app_links SEMI JOIN library_elements USING (app_id) SEMI JOIN games USING (game_id)
GROUP BY app_id
