SELECT game_id, sum(rating)::BIGINT AS popularity, count(*) AS players,
       round(10 * popularity / players) / 10 AS mean_rating,
       row_number() OVER (ORDER BY popularity DESC, game_id) AS place
FROM ratings
GROUP BY game_id
