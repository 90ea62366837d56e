SELECT rating_system, list(grade ORDER BY length(grade), lower(grade), grade) AS grades
FROM (
    SELECT DISTINCT left(tag_name, strpos(tag_name, ': ') - 1) AS rating_system,
           substr(tag_name, strpos(tag_name, ': ') + 2) AS grade
    FROM catalog_tags
    WHERE tag_kind = 'age_rating' AND contains(tag_name, ': ')
)
GROUP BY rating_system
