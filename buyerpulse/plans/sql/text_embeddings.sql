-- The embedding of every document text and question that has a known word.
WITH sums AS (
    SELECT text, place, sum(occurrences * CAST(value AS DOUBLE)) AS total
    FROM (
        SELECT text, occurrences, unnest(word_vector) AS value, generate_subscripts(word_vector, 1) AS place
        FROM (
            SELECT text, word, count(*) AS occurrences
            FROM (
                SELECT text, unnest(regexp_extract_all(lower(text), '[a-z]+')) AS word
                FROM (SELECT text FROM render_documents UNION SELECT question FROM analyst_questions)
            )
            GROUP BY ALL
        )
        JOIN word_model USING (word)
    )
    GROUP BY ALL
)
SELECT text, [CAST(total / norm AS FLOAT) FOR total IN totals] AS embedding
FROM (SELECT text, list(total ORDER BY place) AS totals, sqrt(sum(total * total)) AS norm FROM sums GROUP BY text)
WHERE norm > 0
