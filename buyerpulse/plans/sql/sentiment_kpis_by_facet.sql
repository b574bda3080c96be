SELECT grouping(source) = 1 AS all_sources, grouping(category) = 1 AS all_categories, source, category,
       count(*) AS total_reviews,
       round_even(1000 * count(*) FILTER (sentiment_label = 'Positive') / nullif(count(*), 0), 0) / 10 AS positive_pct,
       round_even(1000 * count(*) FILTER (sentiment_label = 'Negative') / nullif(count(*), 0), 0) / 10 AS negative_pct,
       round_even(1000 * count(*) FILTER (sentiment_label = 'Neutral') / nullif(count(*), 0), 0) / 10 AS neutral_pct
FROM labelled_reviews
GROUP BY CUBE (source, category)
