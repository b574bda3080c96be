SELECT * FROM ingest_api_reviews
