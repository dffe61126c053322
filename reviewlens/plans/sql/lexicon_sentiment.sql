WITH src AS (SELECT review_id, review_text AS txt FROM stored_reviews),
toks AS (SELECT review_id, unnest(${lex_tokens}) AS tok FROM src),
z AS (
    SELECT s.review_id, coalesce(sum(l.weight), 0)::DOUBLE AS z
    FROM src s LEFT JOIN toks t ON t.review_id = s.review_id LEFT JOIN sentiment_lexicon l ON l.term = t.tok
    GROUP BY s.review_id
)
SELECT z.review_id, z.z,
       CASE WHEN s.txt IS NULL THEN NULL WHEN 1 / (1 + exp(-z.z)) >= 0.5 THEN 'POSITIVE' ELSE 'NEGATIVE' END
           AS sentiment_label,
       CASE WHEN s.txt IS NULL THEN NULL ELSE greatest(1 / (1 + exp(-z.z)), 1 - 1 / (1 + exp(-z.z))) END
           AS sentiment_score
FROM z JOIN src s USING (review_id)
