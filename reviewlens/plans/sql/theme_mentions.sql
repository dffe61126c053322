WITH ${banked_reviews}, ${mentions}
SELECT review_id, pos, bank, final_sentiment, theme FROM mentions
