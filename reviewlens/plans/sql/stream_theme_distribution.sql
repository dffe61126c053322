WITH ${raw_reviews}, ${cleaned_reviews}, td_src AS (SELECT bank, ${themes_of} AS identified_theme
    FROM (SELECT *, review AS txt FROM cleaned_reviews)), ${theme_dist}
SELECT bank, identified_theme, reviews, pct FROM theme_dist
