-- uses: game_records
SELECT game_id, alias_name, bool_and(added) AS added
FROM (
    SELECT game_id, unnest(aliases) AS alias_name, false AS added FROM games
    UNION ALL
    SELECT game_id, unnest(regexp_extract_all(record ->> '$.aliases', '[^\r\n*]+')), true
    FROM game_records
)
WHERE alias_name IS NOT NULL
GROUP BY game_id, alias_name
