WITH ${banked_reviews},
src AS (
    SELECT review_id, bank, string_split_regex(identified_theme, ',[\t-\r\x1c-\x20\x85\p{Z}]*') AS pieces
    FROM banked_reviews WHERE final_sentiment = 'Negative' AND identified_theme IS NOT NULL
),
m AS (SELECT review_id, bank, unnest(pieces) AS theme FROM src),
m2 AS (SELECT * FROM m WHERE theme <> 'General/Other'),
top AS (
    SELECT theme, row_number() OVER (ORDER BY count(*) DESC, theme) AS rank FROM m2 GROUP BY theme QUALIFY rank <= 8
)
SELECT theme, bank, count(*)::BIGINT AS mentions FROM m2 WHERE theme IN (SELECT theme FROM top) GROUP BY theme, bank
