WITH ${raw_reviews}, ${cleaned_reviews}
SELECT 'min_rows' AS "check", CAST(NULL AS VARCHAR) AS "column",
       count(*)::BIGINT AS observed, count(*) >= 1200 AS passed
FROM cleaned_reviews
