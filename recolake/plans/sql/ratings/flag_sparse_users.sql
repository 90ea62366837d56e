SELECT user_id, game_id, rating, estimated, count(*) OVER (PARTITION BY user_id) >= 5 AS is_valid
FROM ratings
