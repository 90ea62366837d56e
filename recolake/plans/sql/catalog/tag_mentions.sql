-- uses: game_records
WITH lists(list_name, link_role, tag_kind) AS (
    VALUES ('original_game_rating', 'age_rating', 'age_rating'), ('concepts', 'concept', 'concept'),
           ('developers', 'developer', 'company'), ('franchises', 'franchise', 'franchise'),
           ('genres', 'genre', 'genre'), ('platforms', 'platform', 'platform'),
           ('publishers', 'publisher', 'company'), ('themes', 'theme', 'theme')
), listed AS (
    SELECT file_id, game_id, link_role, tag_kind,
           json_extract(json_extract(record, '$.' || list_name), '$[*]') AS elements
    FROM (SELECT *, unnest(json_keys(record)) AS list_name FROM game_records)
    JOIN lists USING (list_name)
)
SELECT *, (element ->> '$.id')::BIGINT AS source_id, element ->> '$.name' AS tag_name
FROM (
    SELECT * EXCLUDE (elements), generate_subscripts(elements, 1) AS place,
           unnest(elements) AS element
    FROM listed
)
WHERE source_id IS NOT NULL AND tag_name IS NOT NULL
