SELECT * FROM ingest_news
