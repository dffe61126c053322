WITH ${raw_reviews}, ${cleaned_reviews}, ${analyzed_reviews}, ${facts}
SELECT * FROM stored_reviews UNION ALL SELECT * FROM inserted
