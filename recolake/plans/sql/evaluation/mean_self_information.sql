-- uses: list_games
WITH training AS (
    SELECT folds.fold, user_id, game_id
    FROM (SELECT DISTINCT fold FROM run_rows) folds JOIN qrels ON qrels.fold <> folds.fold
), information AS (
    SELECT fold, game_id, log2(users / count(*)) AS bits
    FROM training
    JOIN (SELECT fold, count(DISTINCT user_id) AS users FROM training GROUP BY fold) USING (fold)
    GROUP BY fold, game_id, users
)
SELECT model_name, fold, cutoff, avg(list_bits) AS msi
FROM (
    SELECT model_name, fold, cutoff, avg(bits) FILTER (i <= cutoff) AS list_bits
    FROM (SELECT *, unnest([10, 100]) AS cutoff FROM list_games)
    LEFT JOIN information USING (fold, game_id)
    GROUP BY model_name, fold, user_id, cutoff
)
GROUP BY model_name, fold, cutoff
