WITH ${raw_reviews}
SELECT ingest_seq, CAST(date AS DATE) AS date FROM raw_reviews
