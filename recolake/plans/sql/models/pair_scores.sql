-- Every pair of the saved model, by brute force: what the jobs must equal without listing them.
SELECT u.user_id, g.game_id, list_dot_product(u.features::DOUBLE[], g.features::DOUBLE[]) AS score
FROM model_factors u JOIN model_factors g ON u.user_id IS NOT NULL AND g.game_id IS NOT NULL
