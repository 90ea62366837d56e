-- uses: judged_list_games
SELECT model_name, fold, user_id, sum(p / i * coalesce(going_on, 1)) AS err
FROM (
    SELECT *,
           product(1 - p) OVER (
               PARTITION BY model_name, fold, user_id ORDER BY i
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS going_on
    FROM (
        SELECT *, (pow(2, least(greatest(coalesce(rating, 0), 0), 5)) - 1) / 32 AS p
        FROM judged_list_games
    )
)
GROUP BY model_name, fold, user_id
