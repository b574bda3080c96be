SELECT review_id, source, category, product, review_text, review_date, sentiment_label, topic_label
FROM labelled_reviews
WHERE source IN ('flipkart', 'amazon') AND category IN ('Wearables', 'Kitchen_Appliances', 'Electronics')
