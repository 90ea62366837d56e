SELECT account_id, app_id, max(coalesce(playtime, 0)) AS playtime
FROM playtimes
WHERE app_id IN (SELECT app_id FROM app_listings WHERE app_type = 'game')
GROUP BY account_id, app_id
