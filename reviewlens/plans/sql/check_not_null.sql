WITH ${raw_reviews}, ${cleaned_reviews},
n AS (
    SELECT count(*) FILTER (WHERE review_id IS NULL) AS a,
           count(*) FILTER (WHERE review IS NULL) AS b,
           count(*) FILTER (WHERE rating IS NULL) AS c,
           count(*) FILTER (WHERE date IS NULL) AS d,
           count(*) FILTER (WHERE bank IS NULL) AS e
    FROM cleaned_reviews
)
SELECT 'not_null' AS "check", col AS "column", obs::BIGINT AS observed, obs = 0 AS passed
FROM (
    SELECT 'review_id' AS col, a AS obs FROM n UNION ALL
    SELECT 'review', b FROM n UNION ALL
    SELECT 'rating', c FROM n UNION ALL
    SELECT 'date', d FROM n UNION ALL
    SELECT 'bank', e FROM n
)
