WITH ${banked_reviews}
SELECT bank, count(*)::BIGINT AS reviews,
       ((sign(sum(rating)) * ((abs(sum(rating)) * 200 + count(rating)) // (2 * count(rating))))::DECIMAL(18, 0) / 100)::DECIMAL(10, 2)
           AS avg_rating,
       count(*) FILTER (WHERE final_sentiment = 'Negative')::DOUBLE / count(*) * 100 AS negative_pct,
       count(*) FILTER (WHERE coalesce(rating <= 3, false) AND coalesce(contains(lower(review_text), 'slow')
           OR contains(lower(review_text), 'loading') OR contains(lower(review_text), 'transfer')
           OR contains(lower(review_text), 'takes time') OR contains(lower(review_text), 'delay'), false))::BIGINT
           AS complaints,
       count(*) FILTER (WHERE coalesce(contains(identified_theme, ','), false))::BIGINT AS multi_theme
FROM banked_reviews GROUP BY bank
