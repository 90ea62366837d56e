-- uses: playtime_quintiles, count_owners_and_players
SELECT app_id, p20, p40, p60, p80, players, owners
FROM count_owners_and_players LEFT JOIN playtime_quintiles USING (app_id)
