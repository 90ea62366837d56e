SELECT q.user_id, q.game_id, fold, rating,
       list_dot_product(u.features::DOUBLE[], g.features::DOUBLE[]) AS prediction
FROM qrels q
JOIN model_factors u ON u.user_id = q.user_id
JOIN model_factors g ON g.game_id = q.game_id
