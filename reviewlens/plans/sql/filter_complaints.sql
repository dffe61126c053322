WITH ${banked_reviews}
SELECT review_id, bank, rating FROM (SELECT *, review_text AS txt FROM banked_reviews) WHERE ${complaint}
