-- Every text of the exports with its cleaned form.
SELECT raw, coalesce(array_to_string([
    token
    FOR token IN regexp_extract_all(regexp_replace(lower(raw), '[^\pL\pN_{space}]', '', 'g'), '[^{space}]+')
    IF NOT list_contains(general, token)
], ' '), '') AS cleaned
FROM (
    SELECT raw, (SELECT coalesce(list(word), []) FROM stop_words WHERE list_name = 'general') AS general
    FROM (
        SELECT unnest([product, review_text]) AS raw FROM conformed_reviews
        UNION
        SELECT unnest([product_name, price, rate, review, summary]) FROM shop_reviews
    )
    WHERE raw IS NOT NULL
)
