-- uses: load_playtimes
SELECT app_id, count(*) AS owners, nullif(count(*) FILTER (playtime > 0), 0) AS players
FROM load_playtimes
GROUP BY app_id
