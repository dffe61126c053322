td_counts AS (
    SELECT bank, identified_theme, count(*)::BIGINT AS reviews FROM td_src
    WHERE identified_theme IS NOT NULL GROUP BY bank, identified_theme
),
theme_dist AS (
    SELECT bank, identified_theme, reviews,
           round_even(reviews::DOUBLE / sum(reviews) OVER (PARTITION BY bank) * 100 * 10, 0) / 10 AS pct
    FROM td_counts
)
