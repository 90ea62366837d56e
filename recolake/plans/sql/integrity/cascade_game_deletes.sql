SELECT table_name, game_id, outcome, count(*) AS row_count
FROM (
    SELECT 'ratings' AS table_name, game_id, 'deleted' AS outcome FROM ratings
    UNION ALL SELECT 'stored_recs', game_id, 'deleted' FROM stored_recs
    UNION ALL SELECT 'game_links', game_id, 'deleted' FROM game_links
    UNION ALL SELECT 'site_requests', game_id, 'nulled' FROM site_requests
) ANTI JOIN games USING (game_id)
WHERE game_id IS NOT NULL
GROUP BY table_name, game_id, outcome
