WITH ${raw_reviews}
SELECT (row_number() OVER (ORDER BY position, ingest_seq) - 1)::BIGINT AS union_seq, ingest_seq, bank, review_text,
       rating, date, source
FROM raw_reviews
