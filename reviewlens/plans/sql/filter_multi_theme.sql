WITH ${banked_reviews}
SELECT review_id, bank, identified_theme, final_sentiment FROM banked_reviews
WHERE coalesce(contains(identified_theme, ','), false)
