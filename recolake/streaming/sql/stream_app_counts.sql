-- uses: count_owners_and_players
SELECT * FROM count_owners_and_players
