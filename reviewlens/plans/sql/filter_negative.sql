WITH ${banked_reviews}
SELECT review_id, bank, final_sentiment FROM banked_reviews WHERE final_sentiment = 'Negative'
