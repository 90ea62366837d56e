-- uses: fold_training, target_users, target_games
-- By brute force: what the jobs must count and rank without listing it.
SELECT fold, user_id, game_id
FROM target_users JOIN target_games USING (fold)
ANTI JOIN fold_training USING (fold, user_id, game_id)
