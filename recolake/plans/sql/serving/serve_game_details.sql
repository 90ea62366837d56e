-- uses: game_stats
SELECT request_id, game_id, game_name, deck, popularity, players, mean_rating, rating AS own_rating
FROM (SELECT DISTINCT request_id, user_id, game_id FROM site_requests WHERE endpoint = 'game')
JOIN games USING (game_id)
LEFT JOIN game_stats USING (game_id)
LEFT JOIN ratings USING (user_id, game_id)
