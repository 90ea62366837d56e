-- uses: candidate_pairs, pair_scores
SELECT fold, user_id,
       (row_number() OVER (PARTITION BY fold, user_id ORDER BY score DESC, game_id) - 1)::INT
           AS list_rank,
       game_id, score
FROM candidate_pairs JOIN pair_scores USING (user_id, game_id)
QUALIFY list_rank < 100
