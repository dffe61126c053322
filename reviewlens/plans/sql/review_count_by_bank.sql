SELECT b.bank_name, count(s.review_id)::BIGINT AS review_count
FROM stored_reviews s JOIN bank_dim b ON b.bank_id = s.bank_id GROUP BY b.bank_name
