-- uses: precision_and_f_measure, reciprocal_rank_and_ap, ndcg_at_k
-- uses: expected_reciprocal_rank, bpref_and_inferred_ap, rating_errors
SELECT * EXCLUDE (min_grade, pair_count)
FROM precision_and_f_measure
JOIN reciprocal_rank_and_ap USING (model_name, fold, user_id)
JOIN ndcg_at_k USING (model_name, fold, user_id)
JOIN expected_reciprocal_rank USING (model_name, fold, user_id)
JOIN bpref_and_inferred_ap USING (model_name, fold, user_id)
JOIN rating_errors USING (model_name, fold, user_id)
WHERE min_grade = 1
