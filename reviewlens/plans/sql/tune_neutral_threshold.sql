WITH rated AS (
    SELECT normalized_sentiment AS s, CASE WHEN rating <= 2 THEN 'Negative' WHEN rating = 3 THEN 'Neutral' ELSE 'Positive' END AS expected
    FROM stored_reviews WHERE rating BETWEEN 1 AND 5 AND normalized_sentiment IS NOT NULL
),
classed AS (
    SELECT (t / 100)::DECIMAL(3, 2) AS threshold, expected,
           CASE WHEN s > (t / 100)::DECIMAL(3, 2) THEN 'Positive' WHEN s < -((t / 100)::DECIMAL(3, 2)) THEN 'Negative' ELSE 'Neutral' END AS given
    FROM rated, generate_series(50, 100) AS g(t)
),
f1 AS (
    SELECT threshold, c, coalesce(2 * count(*) FILTER (WHERE given = c AND expected = c)
               / nullif(count(*) FILTER (WHERE given = c) + count(*) FILTER (WHERE expected = c), 0), 0) AS f
    FROM classed, unnest(['Negative', 'Neutral', 'Positive']) AS u(c) GROUP BY ALL
),
macro AS (SELECT threshold, sum(f) / 3 AS macro_f1 FROM f1 GROUP BY threshold)
SELECT threshold, count(*) FILTER (WHERE given = 'Negative') AS negative, count(*) FILTER (WHERE given = 'Neutral') AS neutral,
       count(*) FILTER (WHERE given = 'Positive') AS positive, count(*) FILTER (WHERE given = expected) / count(*) AS accuracy, macro_f1,
       row_number() OVER (ORDER BY round(macro_f1, 6) DESC, threshold) = 1 AS is_best
FROM classed JOIN macro USING (threshold) GROUP BY threshold, macro_f1
