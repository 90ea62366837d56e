-- uses: judged_list_games
SELECT model_name, fold, user_id,
       count(*) FILTER (hit AND i <= 5) / 5 AS p_5,
       count(*) FILTER (hit AND i <= 10) / 10 AS p_10,
       count(*) FILTER (hit AND i <= 100) / 100 AS p_100,
       2 * count(*) FILTER (hit) / (count(*) + relevant) AS set_f
FROM judged_list_games
GROUP BY model_name, fold, user_id, relevant
