SELECT game_id,
       TRY(make_date(release_year, coalesce(release_month, 1),
                     if(release_month IS NULL, 1, coalesce(release_day, 1)))) AS release_date
FROM games
