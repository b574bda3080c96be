SELECT category, term, row_number() OVER (PARTITION BY category ORDER BY term) - 1 AS term_index, doc_freq, doc_count
FROM (SELECT category, term, count(*) AS doc_freq FROM review_term_counts GROUP BY ALL)
JOIN (SELECT category, count(*) AS doc_count FROM sheet_documents GROUP BY ALL) USING (category)
WHERE doc_freq >= 5 AND 5 * doc_freq <= 4 * doc_count
