-- uses: reviewed_games, ingest_game_records
SELECT game_id, count(*) AS review_count
FROM reviewed_games ANTI JOIN ingest_game_records USING (game_id)
WHERE game_id IS NOT NULL
GROUP BY game_id
