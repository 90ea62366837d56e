-- uses: evaluate_runs, run_leaderboard
WITH by_folds AS (
    SELECT model_name, fold, avg(if(user_id IS NULL, NULL,
           coalesce(COLUMNS(* EXCLUDE (model_name, fold, user_id, rmse, mae)), 0)))
    FROM (
        SELECT * FROM (SELECT DISTINCT model_name, fold FROM run_rows)
        LEFT JOIN (SELECT DISTINCT fold, user_id FROM qrels) USING (fold)
        LEFT JOIN evaluate_runs USING (model_name, fold, user_id)
    )
    GROUP BY model_name, fold
), by_models AS (
    SELECT model_name, count(*)::INT AS folds,
           CASE WHEN count(COLUMNS(* EXCLUDE (model_name, fold))) = count(*)
                THEN avg(COLUMNS(* EXCLUDE (model_name, fold))) END
    FROM by_folds
    GROUP BY model_name
)
SELECT by_models.*, rmse, mae, gini_10, gini_100, msi_10, msi_100
FROM by_models JOIN run_leaderboard USING (model_name)
