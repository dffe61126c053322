WITH ${raw_reviews}, ${cleaned_reviews},
ids AS (SELECT bank_name, min(bank_id) AS bank_id FROM bank_dim GROUP BY bank_name),
contents AS (
    SELECT text, rating, day, bank_id, sum(f) AS f, sum(s) AS s
    FROM (
        SELECT c.review AS text, c.rating, c.date AS day, i.bank_id, 1 AS f, 0 AS s
        FROM cleaned_reviews c LEFT JOIN ids i ON c.bank = i.bank_name
        UNION ALL
        SELECT r.review_text, r.rating, r.review_date, b.bank_id, 0, 1
        FROM stored_reviews r LEFT JOIN bank_dim b ON r.bank_id = b.bank_id
    ) GROUP BY ALL
),
totals AS (SELECT bank_id, sum(f) AS feed, sum(s) AS stored, sum(least(f, s)) AS matched FROM contents GROUP BY bank_id)
SELECT t.bank_id, b.bank_name AS bank, feed::BIGINT AS feed, stored::BIGINT AS stored, matched::BIGINT AS matched,
       (feed - matched)::BIGINT AS missing, (stored - matched)::BIGINT AS extra
FROM totals t LEFT JOIN bank_dim b ON t.bank_id = b.bank_id
