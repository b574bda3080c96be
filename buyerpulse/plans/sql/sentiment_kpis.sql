SELECT total_reviews, positive_pct, negative_pct, neutral_pct
FROM sentiment_kpis_by_facet
WHERE all_sources AND all_categories
