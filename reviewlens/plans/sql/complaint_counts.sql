WITH ${banked_reviews}, cc_src AS (SELECT *, review_text AS txt FROM banked_reviews), ${complaint_counts}
SELECT bank, is_total, complaints FROM cc
