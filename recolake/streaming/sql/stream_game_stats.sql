-- uses: apply_rating_posts
SELECT game_id, sum(rating)::BIGINT AS popularity, count(*) AS players,
       round(10 * popularity / players) / 10 AS mean_rating
FROM apply_rating_posts
GROUP BY game_id
