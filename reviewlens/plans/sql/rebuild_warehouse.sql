WITH ${raw_reviews}, ${cleaned_reviews}, ${analyzed_reviews},
firsts AS (SELECT bank_name, min(position) AS p FROM app_registry GROUP BY bank_name),
banks AS (SELECT (row_number() OVER (ORDER BY p, bank_name))::INTEGER AS bank_id, bank_name FROM firsts)
SELECT a.review_id::BIGINT AS review_id, b.bank_id, a.review AS review_text, a.rating, a.date AS review_date, a.sentiment_label,
       round(a.sentiment_score, 4)::DECIMAL(5, 4) AS sentiment_score,
       round(a.normalized_sentiment, 4)::DECIMAL(5, 4) AS normalized_sentiment, a.final_sentiment, a.identified_theme, a.source
FROM analyzed_reviews a JOIN banks b ON b.bank_name = a.bank
WHERE a.review IS NOT NULL AND a.rating IS NOT NULL AND a.date IS NOT NULL AND a.source IS NOT NULL AND length(a.source) <= 50
