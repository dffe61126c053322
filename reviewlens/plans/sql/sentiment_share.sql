WITH ${banked_reviews}, ${crosstab},
l AS (
    SELECT bank, 'Negative' AS sentiment, negative AS n, negative + neutral + positive AS t FROM crosstab UNION ALL
    SELECT bank, 'Neutral', neutral, negative + neutral + positive FROM crosstab UNION ALL
    SELECT bank, 'Positive', positive, negative + neutral + positive FROM crosstab
)
SELECT bank, sentiment, n, CASE WHEN t = 0 THEN 0.0 ELSE n::DOUBLE / t * 100 END AS pct FROM l
