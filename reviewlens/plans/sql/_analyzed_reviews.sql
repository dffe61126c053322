an_src AS (SELECT review_id, review AS txt FROM cleaned_reviews),
an_tokens AS (SELECT review_id, unnest(${lex_tokens}) AS tok FROM an_src),
an_z AS (
    SELECT s.review_id, coalesce(sum(l.weight), 0)::DOUBLE AS z
    FROM an_src s LEFT JOIN an_tokens t ON t.review_id = s.review_id LEFT JOIN sentiment_lexicon l ON l.term = t.tok
    GROUP BY s.review_id
),
an_p AS (SELECT review_id, 1.0 / (1.0 + exp(-z)) AS p FROM an_z),
analyzed_reviews AS (
    SELECT c.review_id, c.review, c.rating, c.date, c.source, c.bank,
           CASE WHEN c.review IS NULL THEN NULL WHEN p >= 0.5 THEN 'POSITIVE' ELSE 'NEGATIVE' END AS sentiment_label,
           CASE WHEN c.review IS NULL THEN NULL ELSE greatest(p, 1 - p) END AS sentiment_score,
           CASE WHEN c.review IS NULL THEN 0.0 WHEN p >= 0.5 THEN greatest(p, 1 - p) ELSE -greatest(p, 1 - p) END
               AS normalized_sentiment,
           CASE WHEN c.review IS NOT NULL AND p >= 0.5 AND greatest(p, 1 - p) > 0.5 THEN 'Positive'
                WHEN c.review IS NOT NULL AND p < 0.5 AND greatest(p, 1 - p) > 0.5 THEN 'Negative'
                ELSE 'Neutral' END AS final_sentiment,
           ${themes_of} AS identified_theme
    FROM (SELECT *, review AS txt FROM cleaned_reviews) c JOIN an_p USING (review_id)
)
