-- uses: game_stats, genre_stats, genre_games
SELECT game_id, tag_id, popularity, players, mean_rating,
       row_number() OVER (ORDER BY popularity DESC, game_id) AS place
FROM game_stats JOIN genre_games USING (game_id)
WHERE tag_id = (SELECT tag_id FROM genre_stats WHERE place = 1)
