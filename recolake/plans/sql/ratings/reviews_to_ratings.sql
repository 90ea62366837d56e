-- uses: reviewed_games, last_used_id
SELECT reviewer, game_id, (FROM last_used_id) + dense_rank() OVER (ORDER BY reviewer) AS user_id,
       score AS rating, false AS estimated
FROM reviewed_games SEMI JOIN games USING (game_id)
QUALIFY row_number() OVER (PARTITION BY reviewer, game_id ORDER BY tier, file_id, score DESC) = 1
