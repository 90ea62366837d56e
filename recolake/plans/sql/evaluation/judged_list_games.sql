-- uses: list_games
SELECT list_games.*, rating, coalesce(rating >= 1, false) AS hit, relevant
FROM list_games
JOIN (
    SELECT fold, user_id, count(*) FILTER (rating >= 1) AS relevant
    FROM qrels
    GROUP BY fold, user_id
) USING (fold, user_id)
LEFT JOIN qrels USING (fold, user_id, game_id)
