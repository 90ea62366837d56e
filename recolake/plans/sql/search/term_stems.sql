-- uses: analysed_terms
-- Porter's algorithm as a table of rules. In each step the rule with the longest fitting suffix
-- applies if the stem's pattern of consonants (c) and vowels (v) has what the rule needs.
WITH RECURSIVE rules AS (
    SELECT step, needs, split_part(rule, '>', 1) AS suffix, split_part(rule, '>', 2) AS ending
    FROM (
        SELECT step, needs, unnest(string_split(rules, ' ')) AS rule
        FROM (VALUES
            (1, '', 'sses>ss ies>i ss>ss s>'),
            (2, 'vc', 'eed>ee'),
            (2, 'v', 'ed>+ ing>+'),
            (4, 'v', 'y>i'),
            (5, 'vc', 'ational>ate tional>tion enci>ence anci>ance izer>ize bli>ble alli>al'),
            (5, 'vc', 'entli>ent eli>e ousli>ous ization>ize ation>ate ator>ate alism>al'),
            (5, 'vc', 'iveness>ive fulness>ful ousness>ous aliti>al iviti>ive biliti>ble logi>log'),
            (6, 'vc', 'icate>ic ative> alize>al iciti>ic ical>ic ful> ness>'),
            (7, 'vc.*vc', 'al> ance> ence> er> ic> able> ible> ant> ement> ment> ent> ion> ou>'),
            (7, 'vc.*vc', 'ism> ate> iti> ous> ive> ize>'),
            (8, 'vc', 'e>'),
            (9, 'vc.*v', 'll>l')
        ) AS steps(step, needs, rules)
    )
    UNION ALL
    -- Tidying up after -ed or -ing, whose removal step 2 marks with a plus.
    SELECT 3, '', '+', ''
), stemming AS (
    SELECT DISTINCT term, 1 AS step, term AS word FROM analysed_terms
    UNION ALL
    SELECT term, step + 1,
           CASE WHEN suffix IS NULL OR NOT regexp_matches(sounds, needs) THEN word
                WHEN step = 3 AND (is_short OR stem[-2:] IN ('at', 'bl', 'iz')) THEN stem || 'e'
                WHEN step = 3 AND stem[-1] = stem[-2] AND sounds[-1] = 'c'
                     AND stem[-1] NOT IN ('l', 's', 'z') THEN stem[:-2]
                WHEN suffix = 'ion' AND stem[-1] NOT IN ('s', 't') THEN word
                WHEN step = 8 AND is_short THEN word
                ELSE stem || ending END
    FROM (
        SELECT s.*, needs, suffix, ending,
               left(word, length(word) - length(suffix)) AS stem,
               replace(regexp_replace(
                   regexp_replace(regexp_replace(stem, '[^aeiouy]', 'c', 'g'), '[aeiou]', 'v', 'g'),
                   '(^|[vy])y', '\1c', 'g'), 'y', 'v') AS sounds,
               regexp_full_match(sounds, 'c+vc') AND stem[-1] NOT IN ('w', 'x', 'y') AS is_short
        FROM stemming s LEFT JOIN rules r ON r.step = s.step AND ends_with(word, suffix)
        WHERE s.step < 10
        QUALIFY row_number() OVER (PARTITION BY term ORDER BY length(suffix) DESC) = 1
    )
)
SELECT term, if(length(term) > 2, word, term) AS stem FROM stemming WHERE step = 10
