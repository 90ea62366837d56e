-- uses: load_staff_reviews, load_user_reviews
SELECT *,
       TRY_CAST(regexp_extract(game_ref, '(?:^|-)([0-9]+)$', 1) AS BIGINT) AS named,
       CASE named WHEN 31776 THEN 12572 WHEN 22362 THEN 8161 WHEN 35534 THEN 2600
            ELSE named END AS game_id
FROM (
    SELECT 1 AS tier, file_id, reviewer, game_ref, score FROM load_staff_reviews
    UNION ALL
    SELECT 2, file_id, reviewer, game_ref, score FROM load_user_reviews
)
