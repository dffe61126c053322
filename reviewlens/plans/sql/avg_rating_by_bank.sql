SELECT b.bank_name, ${avg_rating} AS avg_rating
FROM stored_reviews s JOIN bank_dim b ON b.bank_id = s.bank_id GROUP BY b.bank_name
