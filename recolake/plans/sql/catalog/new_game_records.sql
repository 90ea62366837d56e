-- uses: game_records
SELECT *
FROM game_records ANTI JOIN games USING (game_id)
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY file_id) = 1
