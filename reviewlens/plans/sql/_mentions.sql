mention_src AS (
    SELECT review_id, bank, final_sentiment,
           string_split_regex(identified_theme, ',[\t-\r\x1c-\x20\x85\p{Z}]*') AS pieces
    FROM banked_reviews WHERE coalesce(contains(identified_theme, ','), false)
),
mentions AS (
    SELECT review_id, (unnest(generate_series(0, len(pieces) - 1)))::INTEGER AS pos, bank, final_sentiment,
           unnest(pieces) AS theme
    FROM mention_src
),
neg_counts AS (
    SELECT theme, count(*)::BIGINT AS mentions FROM mentions WHERE final_sentiment = 'Negative' GROUP BY theme
),
top_pain AS (
    SELECT theme, mentions, (row_number() OVER (ORDER BY mentions DESC, theme))::INTEGER AS rank
    FROM neg_counts QUALIFY rank <= 8
)
