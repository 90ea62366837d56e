-- uses: judged_list_games
WITH ideal AS (
    SELECT fold, user_id,
           sum(greatest(rating, 0) / log2(i + 1)) FILTER (i <= 5) AS best_5,
           sum(greatest(rating, 0) / log2(i + 1)) FILTER (i <= 10) AS best_10,
           sum(greatest(rating, 0) / log2(i + 1)) FILTER (i <= 100) AS best_100
    FROM (
        SELECT *, row_number() OVER (PARTITION BY fold, user_id ORDER BY rating DESC) AS i
        FROM qrels
    )
    GROUP BY fold, user_id
)
SELECT model_name, fold, user_id,
       coalesce(sum(rating / log2(i + 1) / best_5) FILTER (hit AND i <= 5), 0) AS ndcg_5,
       coalesce(sum(rating / log2(i + 1) / best_10) FILTER (hit AND i <= 10), 0) AS ndcg_10,
       coalesce(sum(rating / log2(i + 1) / best_100) FILTER (hit AND i <= 100), 0) AS ndcg_100
FROM judged_list_games JOIN ideal USING (fold, user_id)
GROUP BY model_name, fold, user_id
