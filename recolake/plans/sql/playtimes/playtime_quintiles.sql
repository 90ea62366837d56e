-- uses: load_playtimes
SELECT app_id,
       quantile_cont(playtime, 0.2) AS p20, quantile_cont(playtime, 0.4) AS p40,
       quantile_cont(playtime, 0.6) AS p60, quantile_cont(playtime, 0.8) AS p80
FROM load_playtimes
WHERE playtime > 0
GROUP BY app_id
