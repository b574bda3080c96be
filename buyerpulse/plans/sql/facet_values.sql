SELECT facet, facet_value, trim(replace(facet_value, '_', ' '), {white_space}) AS display_name
FROM (
    SELECT 'source' AS facet, source AS facet_value FROM labelled_reviews
    UNION
    SELECT 'category', category FROM labelled_reviews
)
