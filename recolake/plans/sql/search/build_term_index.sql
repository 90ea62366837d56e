-- uses: analysed_terms, term_stems
SELECT game_id, field_name, stem, count(*) AS tf,
       sum(count(*)) OVER (PARTITION BY game_id, field_name)::BIGINT AS field_length,
       count(*) OVER (PARTITION BY field_name, stem) AS df
FROM analysed_terms JOIN term_stems USING (term)
WHERE field_name <> 'q'
GROUP BY game_id, field_name, stem
