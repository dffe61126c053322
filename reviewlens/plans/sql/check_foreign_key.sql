SELECT review_id, bank_id FROM stored_reviews
WHERE bank_id IS NOT NULL AND bank_id NOT IN (SELECT bank_id FROM bank_dim)
