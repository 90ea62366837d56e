WITH valid AS (
    SELECT user_id, game_id, rating, true AS estimated,
           TIMESTAMP '2024-04-01' AS created_at, TIMESTAMP '2024-04-01' AS updated_at
    FROM qrels
    QUALIFY count(*) OVER (PARTITION BY user_id) >= 5
)
SELECT * FROM valid
UNION ALL BY NAME
SELECT * FROM ratings ANTI JOIN valid USING (user_id, game_id)
