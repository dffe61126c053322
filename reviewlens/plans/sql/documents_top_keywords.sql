WITH kw_src AS (SELECT doc_id AS review_id, text AS txt, source AS grp FROM documents),
${kw_tokens}, ${tfidf}
SELECT grp AS source, rank, term, score FROM kw_top
