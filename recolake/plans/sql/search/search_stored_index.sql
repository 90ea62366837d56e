-- uses: search_games
SELECT * FROM search_games
