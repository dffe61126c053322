WITH kw_src AS (SELECT review_id, review_text AS txt FROM stored_reviews),
lexed AS (SELECT review_id, ${lex_tokens} AS toks FROM kw_src),
stop AS (SELECT list(term) AS terms FROM stop_terms)
SELECT review_id, list_filter(toks, lambda t: length(t) > 2 AND NOT list_contains(stop.terms, t)) AS tokens
FROM lexed, stop
