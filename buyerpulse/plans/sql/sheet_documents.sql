-- The workbook reviews that count as documents of a topic model.
SELECT review_id, category, lda_text
FROM topic_texts
WHERE source = 'amazon' AND category IS NOT NULL AND cleaned_text <> ''
