deduped AS (
    SELECT * FROM raw_reviews
    QUALIFY row_number() OVER (PARTITION BY review_text, bank, rating, date ORDER BY ingest_seq) = 1
),
kept AS (
    SELECT * FROM deduped
    WHERE review_text IS NOT NULL
      AND regexp_matches(review_text, '[^\t-\r\x1c-\x20\x85\p{Z}]')
),
cleaned_reviews AS (
    SELECT (row_number() OVER (ORDER BY ingest_seq) - 1)::BIGINT AS review_id,
           review_text AS review,
           rating,
           CAST(date AS DATE) AS date,
           source,
           bank,
           ingest_seq
    FROM kept
)
