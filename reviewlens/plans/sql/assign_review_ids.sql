WITH ${raw_reviews}, ${cleaned_reviews}
SELECT ingest_seq, review_id FROM cleaned_reviews
