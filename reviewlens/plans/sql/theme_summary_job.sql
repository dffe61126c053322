WITH ${raw_reviews}, ${cleaned_reviews}, ${analyzed_reviews}, td_src AS (SELECT * FROM analyzed_reviews), ${theme_dist},
kw_src AS (SELECT review_id, review AS txt, bank AS grp FROM analyzed_reviews), ${kw_tokens}, ${tfidf}, ${summary}
SELECT bank, theme_distribution, top_keywords FROM summary
