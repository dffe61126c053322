WITH ${banked_reviews}, ${mentions}
SELECT theme, mentions, rank FROM top_pain
