-- Each phrase of each keyword as its words, with a space before, between and after them.
SELECT * FROM (
    SELECT keyword_id, feed, category, keyword,
           regexp_replace(' ' || lower(phrase) || ' ', '[^a-z]+', ' ', 'g') AS words
    FROM (
        SELECT *, unnest(if(feed = 'post', string_split(keyword, ' OR '), [keyword])) AS phrase FROM category_keywords
    )
)
WHERE words <> ' '
