SELECT s.review_id, s.bank_id, b.bank_name, s.rating FROM stored_reviews s JOIN bank_dim b ON b.bank_id = s.bank_id
