-- uses: list_requests, passing_games, game_stats
SELECT request_id,
       row_number() OVER (
           PARTITION BY request_id ORDER BY updated_at DESC NULLS LAST, game_id DESC
       )::INT AS place,
       game_id, rating AS own_rating, estimated, popularity, players, mean_rating
FROM list_requests
JOIN ratings USING (user_id)
JOIN passing_games USING (request_id, game_id)
JOIN (SELECT * EXCLUDE (place) FROM game_stats) USING (game_id)
WHERE endpoint = 'history'
QUALIFY place <= 100
