WITH cleaned_reviews AS (
    SELECT review_id, review_text AS review, rating, review_date AS date, source, bank_id AS bank FROM stored_reviews
), ${analyzed_reviews}
SELECT review_id, bank AS bank_id, review AS review_text, rating, date AS review_date, sentiment_label,
       round(sentiment_score, 4)::DECIMAL(5, 4) AS sentiment_score,
       round(normalized_sentiment, 4)::DECIMAL(5, 4) AS normalized_sentiment, final_sentiment, identified_theme, source
FROM analyzed_reviews
