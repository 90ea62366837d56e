-- uses: library_elements, select_store_games
SELECT request_id, requested_at, user_id, app_id, max(playtime) AS playtime
FROM library_elements SEMI JOIN select_store_games USING (app_id)
WHERE user_id IS NOT NULL AND playtime IS NOT NULL
GROUP BY request_id, requested_at, user_id, app_id
