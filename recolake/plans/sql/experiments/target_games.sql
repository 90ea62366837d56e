-- uses: fold_training
SELECT fold, game_id FROM qrels INTERSECT SELECT fold, game_id FROM fold_training
