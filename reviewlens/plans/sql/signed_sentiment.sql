SELECT review_id,
       CASE WHEN sentiment_label = 'POSITIVE' THEN sentiment_score::DOUBLE
            WHEN sentiment_label = 'NEGATIVE' THEN -sentiment_score::DOUBLE
            ELSE 0.0 END AS normalized
FROM stored_reviews
