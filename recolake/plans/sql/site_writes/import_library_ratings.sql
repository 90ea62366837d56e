-- uses: imported_estimates
WITH changes AS (
    SELECT user_id, game_id, rating, true AS estimated, requested_at AS created_at,
           requested_at AS updated_at
    FROM imported_estimates ANTI JOIN (FROM ratings WHERE NOT estimated) USING (user_id, game_id)
    QUALIFY row_number()
        OVER (PARTITION BY user_id, game_id ORDER BY requested_at DESC, request_id DESC) = 1
)
SELECT * FROM changes
UNION ALL BY NAME
SELECT * FROM ratings ANTI JOIN changes USING (user_id, game_id)
