-- uses: library_entries, cut_points_in_fifths, stored_app_links
SELECT request_id, requested_at, user_id, game_id,
       (1 + len([cut FOR cut IN fifths IF cut <= 5 * playtime::HUGEINT]))::INT AS rating
FROM library_entries JOIN cut_points_in_fifths USING (app_id) JOIN stored_app_links USING (app_id)
QUALIFY row_number() OVER (PARTITION BY request_id, game_id ORDER BY app_id) = 1
