WITH ${banked_reviews}, ${mentions}
SELECT theme, bank, count(*)::BIGINT AS mentions FROM mentions
WHERE final_sentiment = 'Negative' AND theme IN (SELECT theme FROM top_pain)
GROUP BY theme, bank
