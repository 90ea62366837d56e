-- uses: analysed_terms, term_stems, build_term_index, named_links
WITH postings AS (
    SELECT *, max(df) OVER (PARTITION BY stem) AS largest_df, (SELECT count(*) FROM games) AS n
    FROM build_term_index
    JOIN (VALUES ('game_name', 3), ('aliases', 3), ('deck', 2), ('description', 1))
        AS boosts(field_name, boost) USING (field_name)
), means AS (
    SELECT field_name, sum(tf) / count(DISTINCT game_id) AS mean FROM postings GROUP BY field_name
), by_stem AS (
    SELECT stem, game_id, 0.7 * max(score) + 0.3 * sum(score) AS score
    FROM (
        SELECT stem, game_id,
               boost * ln(1 + (n - largest_df + 0.5) / (largest_df + 0.5))
                   * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * field_length / mean)) AS score
        FROM postings JOIN means USING (field_name)
    )
    GROUP BY stem, game_id
), by_text AS (
    SELECT q, game_id, sum(score) AS score
    FROM (
        SELECT DISTINCT q, stem FROM analysed_terms JOIN term_stems USING (term)
        WHERE field_name = 'q'
    ) JOIN by_stem USING (stem)
    GROUP BY q, game_id
), by_tag AS (
    SELECT q, game_id, ln(1 + ((SELECT count(*) FROM games) - df + 0.5) / (df + 0.5)) AS score
    FROM (
        SELECT tag_name AS q, game_id, count(*) OVER (PARTITION BY tag_name, link_role) AS df
        FROM named_links SEMI JOIN games USING (game_id)
        WHERE link_role IN ('concept', 'genre', 'theme') AND tag_name <> ''
          AND tag_name IN (SELECT trim(q, ' ') FROM site_requests WHERE endpoint = 'search')
        GROUP BY tag_name, link_role, game_id
    )
)
SELECT q, game_id, 0.7 * max(score) + 0.3 * sum(score) AS score
FROM (FROM by_text UNION ALL FROM by_tag)
GROUP BY q, game_id
