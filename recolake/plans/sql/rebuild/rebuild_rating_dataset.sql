-- uses: ingest_game_records, merge_game_aliases, last_used_id
WITH catalogue AS (
    SELECT game_id, game_name, list(alias_name) AS aliases
    FROM ingest_game_records LEFT JOIN merge_game_aliases USING (game_id)
    GROUP BY game_id, game_name
), links AS (
    WITH games AS (FROM catalogue)
    SELECT game_id, 'app' AS link_role, app_id FROM ({{all_app_links}})
), rated AS (
    WITH games AS (FROM catalogue), game_links AS (FROM links)
    SELECT 'reviewer' AS rater_kind, reviewer AS rater_key, NULL AS number, game_id, rating,
           estimated
    FROM ({{reviews_to_ratings}})
    UNION ALL
    SELECT 'account', account_id::VARCHAR, account_id, game_id, rating, estimated
    FROM ({{estimate_ratings}})
)
SELECT rater_kind, rater_key, game_id,
       (FROM last_used_id) + dense_rank() OVER (ORDER BY rater_kind DESC, number, rater_key)
           AS user_id,
       rating, estimated
FROM rated
QUALIFY count(*) OVER (PARTITION BY rater_kind, rater_key) >= 5
