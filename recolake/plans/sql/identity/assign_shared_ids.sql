-- uses: load_staff_reviews, load_user_reviews, active_accounts
SELECT rater_kind, rater_key,
       row_number() OVER (ORDER BY tier, rater_kind, number, rater_key) AS shared_id
FROM (
    SELECT 1 AS tier, tag_kind AS rater_kind, source_id AS number, source_id::VARCHAR AS rater_key
    FROM catalog_tags
    UNION SELECT 2, 'reviewer', NULL, reviewer FROM load_staff_reviews
    UNION SELECT 2, 'reviewer', NULL, reviewer FROM load_user_reviews
    UNION SELECT 3, 'account', account_id, account_id::VARCHAR FROM active_accounts
)
