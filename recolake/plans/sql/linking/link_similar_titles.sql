-- uses: select_store_games, game_names, stored_app_links, link_equal_titles
WITH unlinked AS (
    SELECT app_id, title AS name, false AS is_alias
    FROM select_store_games
    ANTI JOIN stored_app_links USING (app_id)
    ANTI JOIN link_equal_titles USING (app_id)
), keys AS (
    SELECT app_id, game_id,
           regexp_replace(
               CASE WHEN is_alias THEN replace(lower(name), ':', '')
                    ELSE replace(regexp_replace(regexp_replace(lower(name),
                         ' :|[.,'']', '', 'g'), ': | - ', ' ', 'g'), '&', 'and') END,
               '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS key
    FROM (FROM unlinked UNION ALL BY NAME FROM game_names)
), matches AS (
    SELECT a.app_id, g.game_id, a.key = g.key AS whole, length(g.key) AS key_length
    FROM (FROM keys WHERE app_id IS NOT NULL) a
    JOIN (FROM keys WHERE game_id IS NOT NULL AND key <> '') g ON contains(a.key, g.key)
)
SELECT app_id, min(game_id) AS game_id, 'normalized' AS match_method
FROM matches
WHERE whole
GROUP BY app_id
UNION
SELECT app_id, game_id, 'contained'
FROM matches
WHERE key_length >= 3 AND app_id NOT IN (SELECT app_id FROM matches WHERE whole)
