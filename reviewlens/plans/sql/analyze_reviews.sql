WITH ${raw_reviews}, ${cleaned_reviews}, ${analyzed_reviews}
SELECT * FROM analyzed_reviews
