WITH ${raw_reviews}, ${cleaned_reviews}
SELECT review_id, review, rating, date, source, bank FROM cleaned_reviews
