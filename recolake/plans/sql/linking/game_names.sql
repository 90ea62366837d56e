SELECT game_id, game_name AS name, false AS is_alias FROM games
UNION ALL
SELECT game_id, unnest(aliases), true FROM games
