WITH ${raw_reviews}, ${cleaned_reviews}, cc_src AS (SELECT *, review AS txt FROM cleaned_reviews), ${complaint_counts}
SELECT bank, is_total, complaints FROM cc
