WITH ${raw_reviews}, ${cleaned_reviews}
SELECT ingest_seq, review_text, rating, date, source, bank FROM deduped
