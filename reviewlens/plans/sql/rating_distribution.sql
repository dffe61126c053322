WITH ${banked_reviews}
SELECT bank, rating, count(*)::BIGINT AS reviews FROM banked_reviews GROUP BY bank, rating
