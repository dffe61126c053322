fk_rows AS (
    SELECT a.*, b.bank_id,
           list_filter([
               CASE WHEN a.review IS NULL THEN 'null_review_text' END,
               CASE WHEN a.rating IS NULL THEN 'null_rating' END,
               CASE WHEN a.date IS NULL THEN 'null_review_date' END,
               CASE WHEN a.source IS NULL THEN 'null_source' END,
               CASE WHEN length(a.source) > 50 THEN 'long_source' END,
               CASE WHEN length(a.sentiment_label) > 50 THEN 'long_sentiment_label' END,
               CASE WHEN length(a.final_sentiment) > 50 THEN 'long_final_sentiment' END,
               CASE WHEN abs(round(a.sentiment_score, 4)) >= 10 OR abs(round(a.normalized_sentiment, 4)) >= 10
                    THEN 'score_out_of_range' END], lambda x: x IS NOT NULL) AS reasons
    FROM analyzed_reviews a LEFT JOIN bank_dim b ON b.bank_name = a.bank
),
fact_rows AS (
    SELECT review_id::BIGINT AS review_id, bank_id::INTEGER AS bank_id, review AS review_text, rating,
           date AS review_date, sentiment_label, round(sentiment_score, 4)::DECIMAL(5, 4) AS sentiment_score,
           round(normalized_sentiment, 4)::DECIMAL(5, 4) AS normalized_sentiment, final_sentiment,
           identified_theme, source
    FROM fk_rows WHERE bank_id IS NOT NULL AND len(reasons) = 0
),
inserted AS (
    SELECT * FROM fact_rows WHERE review_id NOT IN (SELECT review_id FROM stored_reviews)
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY review_id) = 1
)
