-- uses: list_requests, passing_games, game_stats
WITH requests AS (
    SELECT * FROM list_requests WHERE endpoint = 'recommendations' AND user_id IS NOT NULL
), own AS (
    SELECT user_id, game_id, max(list_rank) AS list_rank
    FROM stored_recs ANTI JOIN ratings USING (user_id, game_id)
    GROUP BY user_id, game_id
), starting AS (
    SELECT request_id, game_id, list_rank, true AS personal FROM requests JOIN own USING (user_id)
    UNION ALL
    SELECT request_id, game_id, place, false
    FROM requests ANTI JOIN own USING (user_id) JOIN game_stats ON place <= 100
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY list_rank)::INT AS place,
       game_id, personal, popularity, players, mean_rating
FROM starting
JOIN passing_games USING (request_id, game_id)
LEFT JOIN (SELECT * EXCLUDE (place) FROM game_stats) USING (game_id)
QUALIFY place <= 100
