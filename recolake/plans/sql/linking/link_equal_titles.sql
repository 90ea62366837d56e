-- uses: select_store_games, game_names, stored_app_links
WITH folded AS (
    SELECT app_id, game_id,
           rtrim(lower(regexp_replace(strip_accents(name), '\p{M}', '', 'g')), ' ') AS key
    FROM (SELECT app_id, title AS name FROM select_store_games UNION ALL BY NAME FROM game_names)
)
SELECT a.app_id, g.game_id
FROM folded a JOIN folded g USING (key)
WHERE key <> '' AND a.app_id IS NOT NULL AND g.game_id IS NOT NULL
EXCEPT
SELECT app_id, game_id FROM stored_app_links
