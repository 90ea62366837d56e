-- uses: named_links
-- Every occurrence of a term in a game's fields, or in a search text (the field 'q').
-- SQL has no table of HTML entities, so only the common ones are decoded.
WITH texts AS (
    SELECT game_id, 'game_name' AS field_name, game_name AS text FROM games
    UNION ALL SELECT game_id, 'aliases', unnest(aliases) FROM games
    UNION ALL SELECT game_id, 'deck', deck FROM games
    UNION ALL SELECT game_id, 'description', description FROM games
    UNION ALL
    SELECT game_id, link_role || 's', tag_name
    FROM named_links SEMI JOIN games USING (game_id)
    WHERE link_role IN ('concept', 'genre', 'theme')
    UNION ALL
    SELECT DISTINCT NULL, 'q', trim(q, ' ') FROM site_requests WHERE endpoint = 'search'
), plain AS (
    SELECT game_id, field_name, CASE WHEN field_name = 'q' THEN text END AS q,
           regexp_replace(text,
               '(?is)<!--.*?-->|<script\b.*?</script>|<style\b.*?</style>|</?[a-z][^>]*>',
               ' ', 'g') AS stripped,
           regexp_replace(replace(replace(stripped, '&eacute;', 'é'), '&#39;', ''''),
               '&(amp|lt|gt|quot|nbsp);', ' ', 'g') AS decoded,
           regexp_replace(lower(decoded), '[''’]s([^\p{L}\p{M}\p{Nd}]|$)', '\1', 'g') AS lowered
    FROM texts
), words AS (
    SELECT game_id, field_name, q,
           unnest(regexp_extract_all(lowered, '[\p{L}\p{M}\p{Nd}]+')) AS word
    FROM plain
)
SELECT game_id, field_name, q, regexp_replace(strip_accents(word), '\p{M}', '', 'g') AS term
FROM words
WHERE term <> '' AND word NOT IN (
    'a', 'an', 'and', 'are', 'as', 'at', 'be', 'but', 'by', 'for', 'if', 'in', 'into', 'is', 'it',
    'no', 'not', 'of', 'on', 'or', 'such', 'that', 'the', 'their', 'then', 'there', 'these',
    'they', 'this', 'to', 'was', 'will', 'with'
)
