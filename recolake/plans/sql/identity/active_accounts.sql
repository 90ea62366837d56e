-- uses: load_playtimes
SELECT account_id, count(*) AS played_games
FROM load_playtimes
WHERE playtime > 0
GROUP BY account_id
HAVING count(*) >= 5
