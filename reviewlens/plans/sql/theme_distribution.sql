WITH ${banked_reviews}, td_src AS (SELECT * FROM banked_reviews), ${theme_dist}
SELECT bank, identified_theme, reviews, pct FROM theme_dist
