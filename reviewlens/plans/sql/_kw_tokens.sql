kw_lex AS (SELECT review_id, ${lex_tokens} AS toks FROM kw_src),
kw_items AS (
    SELECT review_id, unnest(toks) AS tok, unnest(generate_series(1, len(toks))) AS pos FROM kw_lex
),
kw_kept AS (
    SELECT i.review_id, i.pos, coalesce(l.lemma, i.tok) AS tok
    FROM kw_items i LEFT JOIN lemma_forms l ON l.form = i.tok
    WHERE length(i.tok) > 2 AND i.tok NOT IN (SELECT term FROM stop_terms)
),
kw_tokens AS (
    SELECT s.review_id,
           coalesce(list(k.tok ORDER BY k.pos) FILTER (WHERE k.tok IS NOT NULL), []::VARCHAR[]) AS tokens
    FROM kw_src s LEFT JOIN kw_kept k ON k.review_id = s.review_id
    GROUP BY s.review_id
)
