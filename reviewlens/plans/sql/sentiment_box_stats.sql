WITH v AS (
    SELECT rating, normalized_sentiment::DOUBLE AS v FROM stored_reviews
    WHERE rating IS NOT NULL AND normalized_sentiment IS NOT NULL
),
q AS (
    SELECT rating, count(*)::BIGINT AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
           quantile_cont(v, 0.75) AS q3
    FROM v GROUP BY rating
)
SELECT q.rating, q.n, q.q1, q.median, q.q3,
       min(v.v) FILTER (WHERE v.v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(v.v) FILTER (WHERE v.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (WHERE v.v < q.q1 - 1.5 * (q.q3 - q.q1) OR v.v > q.q3 + 1.5 * (q.q3 - q.q1))::BIGINT AS outliers
FROM q JOIN v USING (rating)
GROUP BY q.rating, q.n, q.q1, q.median, q.q3
