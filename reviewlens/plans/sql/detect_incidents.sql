WITH ${raw_reviews}, ${cleaned_reviews},
dated AS (SELECT bank, date AS day, rating, review AS txt FROM cleaned_reviews WHERE date IS NOT NULL),
low AS (SELECT bank, day, ${themes_of} AS themes FROM dated WHERE rating <= 3),
counts AS (SELECT bank, day, count(*) AS n FROM low GROUP BY ALL),
usual AS (
    SELECT c.bank, c.day, c.n, coalesce((SELECT sum(p.n) FROM counts p WHERE p.bank = c.bank AND p.day BETWEEN c.day - 28 AND c.day - 1), 0) / 28 AS m
    FROM counts c
),
alerts AS (
    SELECT u.* FROM usual u JOIN (SELECT bank, min(day) AS first FROM dated GROUP BY bank) f USING (bank)
    WHERE n > m + 3 * sqrt(m + 1) AND day - first >= 28
),
starts AS (SELECT bank, day AS first_day, m AS expected FROM alerts a WHERE NOT EXISTS (FROM alerts b WHERE b.bank = a.bank AND b.day = a.day - 1)),
incidents AS (
    SELECT s.*, (SELECT min(a.day) FROM alerts a WHERE a.bank = s.bank AND a.day >= s.first_day
                 AND NOT EXISTS (FROM alerts b WHERE b.bank = a.bank AND b.day = a.day + 1)) AS last_day
    FROM starts s
),
mentions AS (
    SELECT i.bank, i.first_day, t.theme, count(*) AS n
    FROM incidents i JOIN low l ON l.bank = i.bank AND l.day BETWEEN i.first_day AND i.last_day, unnest(string_split(l.themes, ', ')) AS t(theme)
    WHERE t.theme <> 'General/Other' GROUP BY ALL
),
top AS (
    FROM mentions QUALIFY row_number() OVER (PARTITION BY bank, first_day ORDER BY n DESC, list_position(['Account Access Issues',
        'Transaction Performance', 'User Interface & Experience', 'Reliability & Bugs', 'Customer Support'], theme)) = 1
)
SELECT i.bank, i.first_day, i.last_day,
       (SELECT sum(a.n)::BIGINT FROM alerts a WHERE a.bank = i.bank AND a.day BETWEEN i.first_day AND i.last_day) AS low_reviews,
       i.expected::DOUBLE AS expected, t.theme AS top_theme
FROM incidents i LEFT JOIN top t ON t.bank = i.bank AND t.first_day = i.first_day
