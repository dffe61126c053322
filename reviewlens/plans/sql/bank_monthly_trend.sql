WITH ${banked_reviews},
spans AS (
    SELECT bank, unnest(generate_series(date_trunc('month', min(review_date)), date_trunc('month', max(review_date)), INTERVAL 1 MONTH))::DATE AS month
    FROM banked_reviews GROUP BY bank
),
recent AS (
    SELECT s.bank, s.month, sum(r.rating) AS t, count(r.rating) AS n
    FROM spans s LEFT JOIN banked_reviews r
      ON r.bank = s.bank AND r.review_date >= s.month - INTERVAL 2 MONTH AND r.review_date < s.month + INTERVAL 1 MONTH
    GROUP BY ALL
),
own AS (
    SELECT s.bank, s.month, count(r.review_id) AS reviews, sum(r.rating) AS t, count(r.rating) AS n,
           count(*) FILTER (WHERE r.final_sentiment = 'Negative') AS negative,
           count(*) FILTER (WHERE coalesce(r.rating <= 3, false) AND coalesce(contains(lower(r.review_text), 'slow')
               OR contains(lower(r.review_text), 'loading') OR contains(lower(r.review_text), 'transfer')
               OR contains(lower(r.review_text), 'takes time') OR contains(lower(r.review_text), 'delay'), false)) AS complaints
    FROM spans s LEFT JOIN banked_reviews r ON r.bank = s.bank AND date_trunc('month', r.review_date) = s.month
    GROUP BY ALL
)
SELECT bank, month, o.reviews,
       (((o.t * 200 + o.n) // (2 * o.n))::DECIMAL(18, 0) / 100)::DECIMAL(10, 2) AS avg_rating,
       (((r.t * 200 + r.n) // (2 * r.n))::DECIMAL(18, 0) / 100)::DECIMAL(10, 2) AS avg_rating_3m,
       CASE WHEN o.reviews > 0 THEN o.negative::DOUBLE / o.reviews * 100 END AS negative_pct, o.complaints
FROM own o JOIN recent r USING (bank, month)
