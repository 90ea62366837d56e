-- uses: list_games
WITH run_games AS (
    SELECT model_name, fold, game_id FROM list_games
    UNION
    SELECT model_name, fold, unnest((SELECT list(DISTINCT game_id) FROM qrels))
    FROM (SELECT DISTINCT model_name, fold FROM list_games)
), exposures AS (
    SELECT model_name, fold, cutoff, count(*) FILTER (i <= cutoff) AS x,
           row_number() OVER (PARTITION BY model_name, fold, cutoff ORDER BY x) AS j,
           count(*) OVER (PARTITION BY model_name, fold, cutoff) AS n
    FROM (SELECT *, unnest([10, 100]) AS cutoff FROM run_games)
    LEFT JOIN list_games USING (model_name, fold, game_id)
    GROUP BY model_name, fold, cutoff, game_id
)
SELECT model_name, fold, cutoff, sum((2 * j - n - 1) * x) / nullif((n - 1) * sum(x), 0) AS gini
FROM exposures
GROUP BY model_name, fold, cutoff, n
