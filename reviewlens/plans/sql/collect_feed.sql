WITH ${raw_reviews}
SELECT ingest_seq, review_text, rating, date, source, bank FROM raw_reviews
