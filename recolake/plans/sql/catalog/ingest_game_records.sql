-- uses: new_game_records
SELECT game_id, game_name, site_url, release_year, release_month, release_day, estimated_date,
       false AS added
FROM games
UNION ALL
SELECT game_id, game_name, site_url, release_year, release_month, release_day, estimated_date, true
FROM new_game_records
