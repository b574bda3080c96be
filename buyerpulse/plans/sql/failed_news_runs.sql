-- The runs with a publication time that is neither blank nor readable.
SELECT DISTINCT run_id
FROM ingest_news JOIN publication_days USING (published_at)
WHERE published_day IS NULL AND trim(published_at, {white_space}) <> ''
