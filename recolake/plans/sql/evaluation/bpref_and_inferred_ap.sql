-- uses: judged_list_games
WITH totals AS (
    SELECT fold, user_id, min_grade,
           count(*) FILTER (rating >= min_grade) AS all_r,
           count(*) FILTER (rating < min_grade) AS all_n
    FROM (SELECT *, unnest([1, 4]) AS min_grade FROM qrels)
    GROUP BY fold, user_id, min_grade
), counted AS (
    SELECT *,
           count(*) FILTER (rating >= min_grade) OVER above AS r,
           count(*) FILTER (rating < min_grade) OVER above AS n
    FROM judged_list_games JOIN totals USING (fold, user_id)
    WINDOW above AS (
        PARTITION BY model_name, fold, user_id, min_grade ORDER BY i
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT model_name, fold, user_id, min_grade,
       coalesce(sum(if(all_n = 0, 1, 1 - least(n, all_r) / least(all_r, all_n)) / all_r)
                FILTER (rating >= min_grade), 0) AS bpref,
       coalesce(sum((1 / i + (i - 1) / i * (r + 1e-5) / (r + n + 2e-5)) / all_r)
                FILTER (rating >= min_grade), 0) AS inf_ap
FROM counted
GROUP BY model_name, fold, user_id, min_grade
