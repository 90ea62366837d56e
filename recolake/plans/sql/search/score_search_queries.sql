-- uses: relevance_scores
SELECT q, row_number() OVER (PARTITION BY q ORDER BY round(score, 6) DESC, game_id)::INT AS place,
       game_id, score
FROM relevance_scores
QUALIFY place <= 100
