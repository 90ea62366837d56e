-- uses: evaluate_runs, exposure_gini, mean_self_information
WITH by_users AS (
    SELECT model_name, fold, avg(COLUMNS(* EXCLUDE (model_name, fold, user_id)))
    FROM evaluate_runs
    GROUP BY model_name, fold
), by_runs AS (
    SELECT model_name, fold,
           max(gini) FILTER (cutoff = 10) AS gini_10, max(gini) FILTER (cutoff = 100) AS gini_100,
           max(msi) FILTER (cutoff = 10) AS msi_10, max(msi) FILTER (cutoff = 100) AS msi_100
    FROM exposure_gini JOIN mean_self_information USING (model_name, fold, cutoff)
    GROUP BY model_name, fold
)
SELECT model_name, count(*)::INT AS folds,
       CASE WHEN count(COLUMNS(* EXCLUDE (model_name, fold))) = count(*)
            THEN avg(COLUMNS(* EXCLUDE (model_name, fold))) END
FROM (SELECT * FROM by_users RIGHT JOIN by_runs USING (model_name, fold))
GROUP BY model_name
