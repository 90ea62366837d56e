SELECT folds.fold, user_id, game_id, rating
FROM (SELECT DISTINCT fold FROM qrels) folds JOIN qrels ON qrels.fold <> folds.fold
