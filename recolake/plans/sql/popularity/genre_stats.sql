-- uses: genre_games
SELECT tag_id, sum(rating)::BIGINT AS popularity, count(*) AS players,
       round(10 * popularity / players) / 10 AS mean_rating,
       row_number() OVER (ORDER BY popularity DESC, tag_id) AS place
FROM ratings JOIN genre_games USING (game_id)
GROUP BY tag_id
