-- uses: list_requests, passing_games
SELECT request_id, filters_valid, count(game_id) AS game_count
FROM list_requests LEFT JOIN passing_games USING (request_id)
GROUP BY request_id, filters_valid
