WITH ${raw_reviews}, ${cleaned_reviews}, ${analyzed_reviews}, ${facts}
SELECT * FROM inserted
