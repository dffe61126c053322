SELECT review_id, ${themes_of} AS identified_theme FROM (SELECT review_id, review_text AS txt FROM stored_reviews)
