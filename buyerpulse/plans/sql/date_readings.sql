-- Each date text with the day that it spells as a whole, and the day found also inside a sentence.
WITH texts AS (
    SELECT review_date, trim(review_date, {white_space}) AS whole,
           regexp_extract(
               whole, '(?:^|[^\pL\pN_])([A-Za-z]{3,9}[{space}]+\d\d?,?[{space}]+\d{4})(?:$|[^\pL\pN_])', 1
           ) AS stretch
    FROM (SELECT review_date FROM labelled_reviews UNION SELECT review_date FROM flatten_product_reviews)
),
candidates AS (
    SELECT review_date, false AS searched, whole AS value FROM texts
    UNION ALL
    SELECT review_date, true, if(stretch = '', whole, regexp_replace(stretch, '[{space}]+', ' ', 'g')) FROM texts
),
readings AS (
    SELECT review_date, searched, CAST(CASE
        WHEN regexp_full_match(value, '\d{4}-\d\d-\d\d( \d\d?:\d\d:\d\d)?')
            THEN try_strptime(value, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S'])
        WHEN regexp_full_match(value, '\d\d?(/\d\d?/|-\d\d?-)\d{4}( \d\d?:\d\d:\d\d [AP]M)?')
            THEN try_strptime(
                replace(value, '-', '/'), ['%m/%d/%Y', '%m/%d/%Y %I:%M:%S %p', '%d/%m/%Y', '%d/%m/%Y %I:%M:%S %p']
            )
        WHEN regexp_full_match(value, '[A-Za-z]+ \d\d?,? \d{4}')
            THEN try_strptime(replace(replace(lower(value), 'sept ', 'sep '), ',', ''), ['%B %d %Y', '%b %d %Y'])
    END AS DATE) AS day
    FROM candidates
)
SELECT review_date, max(day) FILTER (NOT searched) AS review_day, max(day) FILTER (searched) AS found_day
FROM readings
WHERE year(day) BETWEEN 1678 AND 2261
GROUP BY review_date
