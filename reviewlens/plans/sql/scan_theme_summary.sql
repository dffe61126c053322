WITH ${banked_reviews}, td_src AS (SELECT * FROM banked_reviews), ${theme_dist},
kw_src AS (SELECT review_id, review_text AS txt, bank AS grp FROM banked_reviews), ${kw_tokens}, ${tfidf}, ${summary}
SELECT bank, theme_distribution, top_keywords FROM summary
