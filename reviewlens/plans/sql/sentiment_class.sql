SELECT review_id,
       CASE WHEN normalized_sentiment::DOUBLE > 0.5 THEN 'Positive'
            WHEN normalized_sentiment::DOUBLE < -0.5 THEN 'Negative'
            ELSE 'Neutral' END AS final
FROM stored_reviews
