banked_reviews AS (
    SELECT s.*, b.bank_name AS bank
    FROM stored_reviews s
    JOIN bank_dim b ON s.bank_id = b.bank_id
)
