-- uses: merge_catalog_tags, load_staff_reviews, load_user_reviews, active_accounts
WITH stored AS (
    SELECT tag_kind AS rater_kind, source_id::VARCHAR AS rater_key, tag_id AS shared_id
    FROM catalog_tags
    UNION SELECT 'user', user_id::VARCHAR, user_id FROM ratings
    UNION SELECT 'user', user_id::VARCHAR, user_id FROM site_requests WHERE user_id IS NOT NULL
), arrived AS (
    SELECT 1 AS tier, tag_kind AS rater_kind, source_id AS number, source_id::VARCHAR AS rater_key
    FROM merge_catalog_tags WHERE added
    UNION SELECT 2, 'reviewer', NULL, reviewer FROM load_staff_reviews
    UNION SELECT 2, 'reviewer', NULL, reviewer FROM load_user_reviews
    UNION SELECT 3, 'account', account_id, account_id::VARCHAR FROM active_accounts
)
SELECT *, false AS added FROM stored
UNION ALL
SELECT rater_kind, rater_key,
       (SELECT coalesce(max(shared_id), 0) FROM stored)
           + row_number() OVER (ORDER BY tier, rater_kind, number, rater_key),
       true
FROM arrived
