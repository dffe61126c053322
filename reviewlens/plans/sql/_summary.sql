sm_banks AS (SELECT DISTINCT bank FROM td_src),
sm_dist AS (
    SELECT bank, map_from_entries(list({'k': identified_theme, 'v': pct})) AS theme_distribution
    FROM theme_dist GROUP BY bank
),
sm_kw AS (SELECT grp AS bank, list(term ORDER BY rank) AS top_keywords FROM kw_top GROUP BY grp),
summary AS (
    SELECT b.bank, coalesce(d.theme_distribution, MAP {}) AS theme_distribution,
           coalesce(k.top_keywords, []::VARCHAR[]) AS top_keywords
    FROM sm_banks b LEFT JOIN sm_dist d ON d.bank = b.bank LEFT JOIN sm_kw k ON k.bank = b.bank
)
