-- uses: pair_scores
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY score DESC, game_id)::INT AS list_rank,
       game_id
FROM pair_scores
QUALIFY list_rank <= 100
