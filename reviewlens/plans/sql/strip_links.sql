SELECT review_id, ${links_text} AS text FROM (SELECT review_id, review_text AS txt FROM stored_reviews)
