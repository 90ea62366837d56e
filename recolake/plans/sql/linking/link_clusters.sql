-- uses: stored_app_links
WITH RECURSIVE ties AS (
    SELECT game_id, min(game_id) OVER (PARTITION BY app_id) AS neighbour FROM stored_app_links
), neighbours AS (
    SELECT game_id, neighbour FROM ties
    UNION
    SELECT neighbour, game_id FROM ties
), reached AS (
    SELECT game_id, game_id AS origin FROM stored_app_links
    UNION
    SELECT neighbour, origin FROM reached JOIN neighbours USING (game_id) WHERE origin < neighbour
)
SELECT app_id, game_id, cluster_id,
       count(DISTINCT app_id) OVER (PARTITION BY cluster_id) AS app_count,
       count(DISTINCT game_id) OVER (PARTITION BY cluster_id) AS game_count
FROM stored_app_links
JOIN (SELECT game_id, min(origin) AS cluster_id FROM reached GROUP BY game_id) USING (game_id)
