WITH kw_src AS (SELECT review_id, review_text AS txt FROM stored_reviews), ${kw_tokens}
SELECT review_id,
       tokens || list_transform(range(1, len(tokens)), lambda i: tokens[i] || ' ' || tokens[i + 1]) AS terms
FROM kw_tokens
