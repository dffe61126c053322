WITH ${raw_reviews}
SELECT ingest_seq, review_text, rating, date, source, bank FROM raw_reviews
WHERE review_text IS NOT NULL AND regexp_matches(review_text, '[^\t-\r\x1c-\x20\x85\p{Z}]')
