-- uses: relevance_scores, list_requests, passing_games, game_stats
SELECT request_id,
       row_number()
           OVER (PARTITION BY request_id ORDER BY round(score, 6) DESC, game_id)::INT AS place,
       game_id, score, popularity, players, mean_rating, rating AS own_rating, estimated
FROM (
    SELECT request_id, user_id, trim(q, ' ') AS q
    FROM list_requests
    WHERE endpoint = 'search' AND filters_valid
)
JOIN relevance_scores USING (q)
JOIN passing_games USING (request_id, game_id)
LEFT JOIN (SELECT * EXCLUDE (place) FROM game_stats) USING (game_id)
LEFT JOIN ratings USING (user_id, game_id)
QUALIFY place <= 100
