-- uses: ingest_game_records
SELECT * FROM ingest_game_records
