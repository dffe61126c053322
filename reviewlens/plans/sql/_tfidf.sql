tf_corpus AS (
    SELECT k.review_id, s.grp, k.tokens FROM kw_tokens k JOIN kw_src s USING (review_id) WHERE len(k.tokens) > 0
),
tf_terms AS (
    SELECT review_id, grp,
           unnest(tokens || list_transform(range(1, len(tokens)), lambda i: tokens[i] || ' ' || tokens[i + 1])) AS term
    FROM tf_corpus
),
tf AS (SELECT review_id, grp, term, count(*) AS tf FROM tf_terms GROUP BY review_id, grp, term),
tf_n AS (SELECT count(*) AS n FROM tf_corpus),
tf_stats AS (SELECT term, sum(tf) AS total_tf, count(*) AS df FROM tf GROUP BY term),
vocab AS (
    SELECT term, total_tf::BIGINT AS total_tf, df::BIGINT AS df,
           ln((1 + n) / (1 + df)) + 1 AS idf,
           (row_number() OVER (ORDER BY total_tf DESC, term))::INTEGER AS rank
    FROM tf_stats, tf_n
    QUALIFY rank <= 1000
),
tf_w AS (SELECT t.review_id, t.grp, t.term, t.tf * v.idf AS w FROM tf t JOIN vocab v USING (term)),
weights AS (
    SELECT review_id, grp, term, w / sqrt(sum(w * w) OVER (PARTITION BY review_id)) AS weight FROM tf_w
),
kw_scores AS (SELECT grp, term, sum(weight) AS score FROM weights GROUP BY grp, term),
kw_top AS (
    SELECT grp, (row_number() OVER (PARTITION BY grp ORDER BY round(score, 6) DESC, term))::INTEGER AS rank, term, score
    FROM kw_scores
    QUALIFY rank <= 15
)
