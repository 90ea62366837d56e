-- uses: judged_list_games
SELECT model_name, fold, user_id, count(score - rating) AS pair_count,
       sqrt(avg(pow(score - rating, 2))) AS rmse, avg(abs(score - rating)) AS mae
FROM judged_list_games
GROUP BY model_name, fold, user_id
