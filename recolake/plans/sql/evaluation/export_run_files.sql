SELECT 'run-' || model_name || '-fold' || fold || '.txt' AS run_folder,
       model_name, fold, user_id, game_id, list_rank,
       CASE WHEN abs(steps % 1) = 0.5 THEN 2 * round(steps * 0.5) / 1e5
            ELSE coalesce(round(steps) / 1e5, score) END AS score
FROM (SELECT *, TRY_CAST(score::VARCHAR AS DECIMAL(32, 20)) * 100000 AS steps FROM run_rows)
