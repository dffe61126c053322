WITH ${raw_reviews}, ${cleaned_reviews}
SELECT c.review_id, c.bank, b.bank_id FROM cleaned_reviews c JOIN bank_dim b ON b.bank_name = c.bank
