WITH ${raw_reviews}, ${cleaned_reviews},
f AS (SELECT bank, min(review_id) AS first_review_id FROM cleaned_reviews WHERE bank IS NOT NULL GROUP BY bank)
SELECT bank, first_review_id, (row_number() OVER (ORDER BY first_review_id))::INTEGER AS position FROM f
