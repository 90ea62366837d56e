SELECT app_id, trim(replace(replace(raw_title, '®', ''), '™', ''), ' ') AS title, crawl
FROM (SELECT app_id, app_type, crawl, coalesce(title, '') AS raw_title FROM app_listings)
WHERE app_type = 'game' AND app_id IN (SELECT app_id FROM playtimes)
QUALIFY row_number()
    OVER (PARTITION BY app_id ORDER BY crawl = 'current' DESC, raw_title DESC, crawl DESC) = 1
