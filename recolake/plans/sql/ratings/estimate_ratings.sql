-- uses: load_playtimes, active_accounts, cut_points_in_fifths, stored_app_links
SELECT account_id, game_id,
       (1 + len([cut FOR cut IN fifths IF cut < 5 * playtime::HUGEINT]))::INT AS rating,
       true AS estimated
FROM load_playtimes
JOIN active_accounts USING (account_id)
JOIN cut_points_in_fifths USING (app_id)
JOIN stored_app_links USING (app_id)
WHERE playtime > 0
QUALIFY row_number() OVER (PARTITION BY account_id, game_id ORDER BY app_id) = 1
