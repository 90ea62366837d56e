-- uses: judged_list_games
SELECT model_name, fold, user_id,
       coalesce(max(1 / i) FILTER (hit), 0) AS recip_rank,
       coalesce(sum(hits / i / relevant) FILTER (hit), 0) AS avg_precision
FROM (
    SELECT *, sum(hit::INT) OVER (PARTITION BY model_name, fold, user_id ORDER BY i) AS hits
    FROM judged_list_games
)
GROUP BY model_name, fold, user_id
