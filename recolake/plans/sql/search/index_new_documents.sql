-- uses: new_game_records
SELECT game_id, game_name,
       TRY(make_date(release_year, coalesce(release_month, 1),
                     if(release_month IS NULL, 1, coalesce(release_day, 1)))) AS release_date,
       nullif(deck, '') AS deck, nullif(description, '') AS description,
       nullif(string_split(image_url, '/')[-1], '') AS image
FROM new_game_records
