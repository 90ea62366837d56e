-- uses: report_lines
SELECT model_name, fold, fields[1] AS measure_name, count(*) AS line_count, avg(value) AS mean_value
FROM report_lines
WHERE file_kind = 'report' AND len(fields) = 3 AND fields[2] <> 'all'
  AND fields[1] IN ('P_5', 'P_10', 'P_100', 'set_F', 'recip_rank', 'map', 'ndcg_cut_5',
                    'ndcg_cut_10', 'ndcg_cut_100', 'err', 'bpref', 'infAP2', 'rmse', 'mae')
GROUP BY model_name, fold, measure_name
