-- uses: analysed_terms
SELECT game_id, field_name, term, count(*) AS tf
FROM analysed_terms
WHERE field_name IN ('game_name', 'aliases', 'deck', 'description')
GROUP BY game_id, field_name, term
