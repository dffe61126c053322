SELECT review_id, ${lex_tokens} AS tokens FROM (SELECT review_id, review_text AS txt FROM stored_reviews)
