WITH copies AS (
    SELECT 'playtimes' AS subject, count(*) AS n FROM playtimes GROUP BY account_id, app_id
    UNION ALL
    SELECT 'app_listings', count(*) FROM app_listings GROUP BY app_id, crawl
    UNION ALL
    SELECT 'run_rows', count(*) FROM run_rows GROUP BY model_name, fold, user_id, game_id
), ties AS (
    SELECT 'playtimes.app_id' AS subject, app_id AS id,
           app_id NOT IN (SELECT app_id FROM app_listings) AS lost
    FROM playtimes
    UNION ALL
    SELECT 'game_links.app_id', app_id, app_id NOT IN (SELECT app_id FROM app_listings)
    FROM game_links
    UNION ALL
    SELECT 'game_links.tag_id', tag_id, tag_id NOT IN (SELECT tag_id FROM catalog_tags)
    FROM game_links
    UNION ALL
    SELECT 'game_links.game_id', game_id, game_id NOT IN (SELECT game_id FROM games)
    FROM game_links
    UNION ALL
    SELECT 'ratings.game_id', game_id, game_id NOT IN (SELECT game_id FROM games) FROM ratings
    UNION ALL
    SELECT 'stored_recs.game_id', game_id, game_id NOT IN (SELECT game_id FROM games)
    FROM stored_recs
)
SELECT 'repeated' AS check_kind, subject, coalesce(sum(n), 0)::BIGINT AS total_rows,
       coalesce(sum(n - 1), 0)::BIGINT AS bad_rows, count(*) FILTER (n > 1) AS bad_keys
FROM unnest(['playtimes', 'app_listings', 'run_rows']) AS checks(subject)
LEFT JOIN copies USING (subject)
GROUP BY subject
UNION ALL
SELECT 'orphan', subject, count(ties.subject), count(id) FILTER (lost),
       count(DISTINCT id) FILTER (lost)
FROM unnest(['playtimes.app_id', 'game_links.app_id', 'game_links.tag_id', 'game_links.game_id',
             'ratings.game_id', 'stored_recs.game_id']) AS checks(subject)
LEFT JOIN ties USING (subject)
GROUP BY subject
