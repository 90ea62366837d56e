-- uses: tokenize_game_text, term_stems
SELECT term, stem, sum(tf)::BIGINT AS occurrences
FROM tokenize_game_text JOIN term_stems USING (term)
GROUP BY term, stem
