-- uses: candidate_pairs
SELECT fold, user_id,
       (row_number() OVER (PARTITION BY fold, user_id ORDER BY score DESC, game_id) - 1)::INT
           AS list_rank,
       game_id, score
FROM candidate_pairs
JOIN (
    SELECT fold, game_id, sum(rating)::BIGINT AS score FROM fold_training GROUP BY fold, game_id
) USING (fold, game_id)
QUALIFY list_rank < 100
