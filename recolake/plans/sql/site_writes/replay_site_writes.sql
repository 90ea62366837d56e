-- uses: accepted_posts, imported_estimates
-- Walks through each pair's writes one by one.
WITH RECURSIVE writes AS (
    SELECT *,
           row_number()
               OVER (PARTITION BY user_id, game_id ORDER BY requested_at, request_id) AS step
    FROM (
        SELECT *, true AS is_post FROM accepted_posts
        UNION ALL
        SELECT *, false FROM imported_estimates
    )
), states AS (
    SELECT user_id, game_id, rating, estimated, created_at, updated_at, 0::BIGINT AS step
    FROM ratings FULL JOIN (SELECT DISTINCT user_id, game_id FROM writes) USING (user_id, game_id)
    UNION ALL
    SELECT s.user_id, s.game_id,
           if(is_post OR s.estimated IS NOT false, w.rating, s.rating),
           NOT is_post AND s.estimated IS NOT false,
           if(s.rating IS NULL OR (NOT is_post AND s.estimated), requested_at, created_at),
           if(is_post OR s.estimated IS NOT false, requested_at, updated_at),
           w.step
    FROM states s
    JOIN writes w ON w.user_id = s.user_id AND w.game_id = s.game_id AND w.step = s.step + 1
)
SELECT * EXCLUDE (step)
FROM states
QUALIFY step = max(step) OVER (PARTITION BY user_id, game_id)
