WITH ${banked_reviews}, kw_src AS (SELECT review_id, review_text AS txt, bank AS grp FROM banked_reviews),
${kw_tokens}, ${tfidf},
rated AS (SELECT review_id, bank, rating FROM banked_reviews),
totals AS (SELECT bank, count(*) AS n, sum(rating) AS total FROM rated GROUP BY bank),
mentioned AS (
    SELECT r.bank, t.term, count(*) AS mentions, sum(r.rating) AS with_total
    FROM (SELECT DISTINCT review_id, term FROM tf) t JOIN rated r USING (review_id) GROUP BY r.bank, t.term
),
scored AS (
    SELECT bank, term, mentions, with_total / mentions AS avg_rating,
           total / n - (total - with_total) / (n - mentions) AS impact
    FROM mentioned JOIN totals USING (bank) WHERE n > mentions
),
ranked AS (
    SELECT bank, CASE WHEN impact > 0 THEN 'driver' ELSE 'pain_point' END AS role, term, mentions, avg_rating, impact
    FROM scored WHERE round(impact, 6) <> 0
)
SELECT bank, role, (row_number() OVER (PARTITION BY bank, role ORDER BY abs(round(impact, 6)) DESC, term))::INTEGER AS rank,
       term, mentions, avg_rating::DOUBLE AS avg_rating, impact::DOUBLE AS impact
FROM ranked QUALIFY rank <= 10
