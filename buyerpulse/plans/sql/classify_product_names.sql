WITH names AS (
    SELECT DISTINCT cleaned_product FROM named_reviews WHERE source = 'flipkart' AND cleaned_product IS NOT NULL
),
label_words AS (
    SELECT DISTINCT category, place, unnest(regexp_extract_all(lower(category || ' ' || keyword), '[a-z]+')) AS word
    FROM (SELECT *, min(keyword_id) OVER (PARTITION BY category) AS place FROM category_keywords)
),
scores AS (
    SELECT cleaned_product, category, place, count(DISTINCT word) AS score
    FROM (SELECT cleaned_product, unnest(string_split(cleaned_product, ' ')) AS word FROM names)
    JOIN label_words USING (word)
    WHERE word <> 'or'
    GROUP BY ALL
)
SELECT cleaned_product, first(category ORDER BY score DESC, place) AS category,
       round_even(1000 * max(score) / sum(score), 0) / 1000 AS confidence
FROM names LEFT JOIN scores USING (cleaned_product)
GROUP BY cleaned_product
