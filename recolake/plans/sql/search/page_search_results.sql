-- uses: search_games
WITH answers AS (FROM search_games) SELECT * FROM ({{requested_pages}})
