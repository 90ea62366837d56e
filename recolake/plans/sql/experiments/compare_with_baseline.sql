-- uses: rank_unseen_candidates, popularity_baseline_run
WITH run_rows AS (
    SELECT 'saved-model' AS model_name, * FROM rank_unseen_candidates
    UNION ALL BY NAME
    SELECT 'popularity' AS model_name, * EXCLUDE (score) FROM popularity_baseline_run
)
SELECT * FROM ({{run_leaderboard}})
