WITH ${raw_reviews}, ${cleaned_reviews},
groups AS (
    SELECT review_text, count(*) AS n FROM raw_reviews GROUP BY review_text, bank, rating, date
)
SELECT (SELECT coalesce(sum(target_count), 0) FROM app_registry)::BIGINT AS target,
       coalesce(sum(n), 0)::BIGINT AS raw,
       coalesce(sum(n - 1), 0)::BIGINT AS duplicates,
       count(*) FILTER (WHERE review_text IS NULL)::BIGINT AS null_text,
       count(*) FILTER (WHERE review_text IS NOT NULL
                        AND NOT regexp_matches(review_text, '[^\t-\r\x1c-\x20\x85\p{Z}]'))::BIGINT AS blank_text,
       (SELECT count(*) FROM cleaned_reviews)::BIGINT AS clean,
       1 - (SELECT count(*) FROM cleaned_reviews) / greatest(coalesce(sum(n), 0), 1)::DOUBLE AS loss_rate
FROM groups
