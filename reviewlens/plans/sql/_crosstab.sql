crosstab AS (
    SELECT bank,
           count(*) FILTER (WHERE final_sentiment = 'Negative')::BIGINT AS negative,
           count(*) FILTER (WHERE final_sentiment = 'Neutral')::BIGINT AS neutral,
           count(*) FILTER (WHERE final_sentiment = 'Positive')::BIGINT AS positive
    FROM banked_reviews WHERE final_sentiment IN ('Negative', 'Neutral', 'Positive')
    GROUP BY bank
)
