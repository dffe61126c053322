WITH ${raw_reviews}, ${cleaned_reviews}
SELECT 'rating_range' AS "check", 'rating' AS "column",
       count(*) FILTER (WHERE NOT coalesce(rating BETWEEN 1 AND 5, false))::BIGINT AS observed,
       count(*) FILTER (WHERE NOT coalesce(rating BETWEEN 1 AND 5, false)) = 0 AS passed
FROM cleaned_reviews
