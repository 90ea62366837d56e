SELECT *,
       row_number() OVER (PARTITION BY model_name, fold, user_id ORDER BY list_rank, game_id) AS i
FROM (
    SELECT model_name, fold, user_id, game_id, min(list_rank) AS list_rank,
           max(score) FILTER (isfinite(score)) AS score
    FROM run_rows
    GROUP BY model_name, fold, user_id, game_id
)
