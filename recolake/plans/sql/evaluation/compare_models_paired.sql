-- uses: evaluate_runs
WITH measured AS (
    UNPIVOT evaluate_runs ON COLUMNS(* EXCLUDE (model_name, fold, user_id))
    INTO NAME measure_name VALUE value
), by_users AS (
    SELECT a.model_name AS model_a, b.model_name AS model_b, measure_name, user_id,
           avg(a.value) AS of_a, avg(b.value) AS of_b
    FROM measured a JOIN measured b USING (fold, user_id, measure_name)
    WHERE a.model_name < b.model_name
    GROUP BY ALL
), compared AS (
    SELECT model_a, model_b, measure_name, count(*) AS user_count, avg(of_a) AS mean_a,
           avg(of_b) AS mean_b, stddev_samp(of_a - of_b) / sqrt(count(*)) AS spread
    FROM by_users
    GROUP BY ALL
)
SELECT * EXCLUDE (spread), if(spread < 1e-12, 0, spread) AS std_error,
       CASE WHEN spread >= 1e-12
            THEN if(abs(mean_a - mean_b) < 1e-12, 0, mean_a - mean_b) / spread END AS t_value
FROM compared
