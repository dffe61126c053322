WITH kw_src AS (SELECT review_id, review_text AS txt FROM stored_reviews), ${kw_tokens},
tagged AS (SELECT review_id, string_split(${themes_of}, ', ') AS themes FROM kw_src),
terms AS (
    SELECT DISTINCT review_id, unnest(tokens || list_transform(range(1, len(tokens)), lambda i: tokens[i] || ' ' || tokens[i + 1])) AS term
    FROM kw_tokens
),
seen AS (
    SELECT term, themes, themes = ['General/Other'] AS untagged FROM terms JOIN tagged USING (review_id)
    WHERE (SELECT ${themes_of} FROM (SELECT term AS txt)) = 'General/Other'
),
counts AS (SELECT term, count(*) FILTER (WHERE NOT untagged) AS mentions, count(*) FILTER (WHERE untagged) AS untagged FROM seen GROUP BY term),
shared AS (SELECT term, theme, count(*) AS o FROM (SELECT term, unnest(themes) AS theme FROM seen WHERE NOT untagged) GROUP BY ALL),
sizes AS (SELECT theme, count(*) AS t FROM (SELECT unnest(themes) AS theme FROM tagged) WHERE theme <> 'General/Other' GROUP BY theme),
total AS (SELECT count(*) AS n FROM tagged WHERE themes <> ['General/Other']),
cells AS (
    SELECT theme, term, mentions, o, untagged, n, t,
           unnest([o, t - o, mentions - o, n - t - mentions + o]) AS seen,
           unnest([t * mentions / n, t * (n - mentions) / n, (n - t) * mentions / n, (n - t) * (n - mentions) / n]) AS expected
    FROM shared JOIN counts USING (term) JOIN sizes USING (theme), total WHERE untagged > 0 AND o * n > mentions * t
),
scored AS (
    SELECT theme, term, mentions, o AS with_theme, untagged, 2 * sum(CASE WHEN seen > 0 THEN seen * ln(seen / expected) ELSE 0 END) AS association
    FROM cells GROUP BY ALL
)
SELECT theme, (row_number() OVER (PARTITION BY theme ORDER BY round(association, 6) DESC, term))::INTEGER AS rank, term,
       mentions, with_theme, untagged, association
FROM scored QUALIFY rank <= 20
