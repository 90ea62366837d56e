-- uses: report_lines, average_measure_reports
WITH fold_values AS (
    SELECT model_name, fold, measure_name, mean_value AS value FROM average_measure_reports
    UNION ALL
    SELECT model_name, fold, fields[1], value
    FROM report_lines SEMI JOIN average_measure_reports USING (model_name, fold)
    WHERE file_kind = 'metric' AND len(fields) = 2 AND fields[1] LIKE '%:'
), by_runs AS (
    SELECT *
    FROM fold_values PIVOT (avg(value) FOR measure_name IN (
        'P_5' AS p_5, 'P_10' AS p_10, 'P_100' AS p_100, 'set_F' AS set_f, 'recip_rank',
        'map' AS avg_precision, 'ndcg_cut_5' AS ndcg_5, 'ndcg_cut_10' AS ndcg_10,
        'ndcg_cut_100' AS ndcg_100, 'err', 'bpref', 'infAP2' AS inf_ap, 'rmse', 'mae',
        'Gini@10:' AS gini_10, 'Gini@100:' AS gini_100, 'MSI@10:' AS msi_10, 'MSI@100:' AS msi_100
    ))
)
SELECT model_name, count(*)::INT AS folds,
       CASE WHEN count(COLUMNS(* EXCLUDE (model_name, fold))) = count(*)
            THEN avg(COLUMNS(* EXCLUDE (model_name, fold))) END
FROM by_runs
GROUP BY model_name
