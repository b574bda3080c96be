SELECT source, review_id, product, cleaned_product,
       if(source = 'flipkart', coalesce(by_rule, classified.category), reviews.category) AS category,
       if(source = 'flipkart', if(by_rule IS NULL, classified.confidence, 1), NULL) AS confidence
FROM (
    SELECT *, CASE
        WHEN regexp_matches(cleaned_product, 'juicer|mixer|grinder') THEN 'Kitchen_Appliances'
        WHEN regexp_matches(cleaned_product, 'charger|cable|cover') THEN 'Mobile_Accessories'
        WHEN regexp_matches(cleaned_product, 'toy|kids|puzzle') THEN 'Toys_Kids'
    END AS by_rule
    FROM named_reviews
) AS reviews
LEFT JOIN classify_product_names AS classified USING (cleaned_product)
