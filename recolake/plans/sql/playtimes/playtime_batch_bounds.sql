SELECT position // 10000 AS batch_no,
       first(account_id ORDER BY position) AS first_account_id,
       first(app_id ORDER BY position) AS first_app_id,
       last(account_id ORDER BY position) AS last_account_id,
       last(app_id ORDER BY position) AS last_app_id,
       count(*) AS key_count
FROM (
    SELECT *, row_number() OVER (ORDER BY account_id, app_id) - 1 AS position
    FROM (SELECT DISTINCT account_id, app_id FROM playtimes)
)
GROUP BY batch_no
