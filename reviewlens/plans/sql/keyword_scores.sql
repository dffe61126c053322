WITH ${banked_reviews}, kw_src AS (SELECT review_id, review_text AS txt, bank AS grp FROM banked_reviews),
${kw_tokens}, ${tfidf}
SELECT grp AS bank, term, score FROM kw_scores
