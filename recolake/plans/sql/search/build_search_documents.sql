-- uses: release_dates, named_links, stored_app_links
WITH by_role AS (
    SELECT game_id, link_role, list(tag_name ORDER BY tag_name) AS names,
           list(twin ORDER BY twin) AS twins
    FROM named_links
    GROUP BY game_id, link_role
), tags AS (
    SELECT game_id, map(list(link_role), list(names)) AS names,
           map(list(link_role), list(twins)) AS twins
    FROM by_role
    GROUP BY game_id
), apps AS (
    SELECT game_id, list(app_id ORDER BY app_id) AS app_ids FROM stored_app_links GROUP BY game_id
)
SELECT game_id, game_name, release_date, nullif(deck, '') AS deck,
       nullif(description, '') AS description, nullif(site_url, '') AS site_url,
       nullif(string_split(image_url, '/')[-1], '') AS image,
       nullif(list_sort(list_distinct(aliases)), []) AS aliases, app_ids,
       names['age_rating'] AS age_ratings, twins['age_rating'] AS age_ratings_strings,
       names['concept'] AS concepts, twins['concept'] AS concepts_strings,
       names['developer'] AS developers, twins['developer'] AS developers_strings,
       names['franchise'] AS franchises, twins['franchise'] AS franchises_strings,
       names['genre'] AS genres, twins['genre'] AS genres_strings,
       names['platform'] AS platforms, twins['platform'] AS platforms_strings,
       names['publisher'] AS publishers, twins['publisher'] AS publishers_strings,
       names['theme'] AS themes, twins['theme'] AS themes_strings
FROM games
JOIN release_dates USING (game_id)
LEFT JOIN tags USING (game_id)
LEFT JOIN apps USING (game_id)
