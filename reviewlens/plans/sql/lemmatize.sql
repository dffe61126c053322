WITH kw_src AS (SELECT review_id, review_text AS txt FROM stored_reviews), ${kw_tokens}
SELECT review_id, tokens FROM kw_tokens
