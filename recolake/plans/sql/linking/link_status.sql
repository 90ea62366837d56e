-- uses: select_store_games, all_app_links
SELECT app_id, title, coalesce(arg_min(match_method, tier), 'none') AS match_method,
       count(DISTINCT game_id) AS games
FROM select_store_games LEFT JOIN all_app_links USING (app_id)
GROUP BY app_id, title
