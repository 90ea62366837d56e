-- uses: publish_tag_ratings
SELECT 'user' AS rater_kind, user_id AS rater_id, game_id, rating
FROM ratings
QUALIFY count(*) OVER (PARTITION BY user_id) >= 20
UNION ALL
SELECT tag_kind, tag_id, game_id, rating
FROM publish_tag_ratings
WHERE tag_kind IN ('genre', 'theme', 'concept', 'company', 'platform')
