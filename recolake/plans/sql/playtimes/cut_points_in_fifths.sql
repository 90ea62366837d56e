-- uses: load_playtimes
-- Five times each cut point, which is a whole number and so compares exactly.
SELECT app_id,
       [(5 - k * last % 5) * sorted[k * last // 5 + 1]
        + (k * last % 5) * coalesce(sorted[k * last // 5 + 2], 0) FOR k IN [1, 2, 3, 4]] AS fifths
FROM (
    SELECT app_id, list(playtime::HUGEINT ORDER BY playtime) AS sorted, count(*) - 1 AS last
    FROM load_playtimes
    WHERE playtime > 0
    GROUP BY app_id
)
