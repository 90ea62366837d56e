-- uses: candidate_pairs
SELECT fold, count(*) AS test_rows,
       (SELECT count(*) FROM fold_training t WHERE t.fold = qrels.fold) AS train_rows,
       (SELECT count(*) FROM target_users t WHERE t.fold = qrels.fold) AS target_users,
       (SELECT count(*) FROM target_games t WHERE t.fold = qrels.fold) AS target_games,
       (SELECT count(*) FROM candidate_pairs t WHERE t.fold = qrels.fold) AS candidate_pairs
FROM qrels
GROUP BY fold
