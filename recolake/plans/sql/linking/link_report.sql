-- uses: link_status
SELECT match_method, count(*) AS apps, count(*) FILTER (games > 1) AS ambiguous_apps,
       sum(games)::BIGINT AS links
FROM link_status
GROUP BY match_method
