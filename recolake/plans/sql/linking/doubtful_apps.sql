-- uses: link_status, count_owners_and_players
SELECT app_id, title, match_method, games, owners
FROM link_status JOIN count_owners_and_players USING (app_id)
WHERE games <> 1
