-- uses: fold_training
SELECT fold, user_id FROM qrels INTERSECT SELECT fold, user_id FROM fold_training
