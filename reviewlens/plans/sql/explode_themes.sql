WITH p AS (
    SELECT review_id, string_split_regex(identified_theme, ',[\t-\r\x1c-\x20\x85\p{Z}]*') AS pieces
    FROM stored_reviews WHERE identified_theme IS NOT NULL
)
SELECT review_id, (unnest(generate_series(0, len(pieces) - 1)))::INTEGER AS pos, unnest(pieces) AS theme FROM p
