WITH ${raw_reviews}, ${cleaned_reviews},
banks AS (
    SELECT bank_name AS bank, count(*) AS apps, coalesce(sum(target_count), 0) AS target
    FROM app_registry GROUP BY bank_name
),
r AS (SELECT bank, count(*) AS n FROM raw_reviews GROUP BY bank),
c AS (SELECT bank, count(*) AS n FROM cleaned_reviews GROUP BY bank)
SELECT b.bank, b.apps::BIGINT AS apps, b.target::BIGINT AS target,
       coalesce(r.n, 0)::BIGINT AS raw, coalesce(c.n, 0)::BIGINT AS clean,
       greatest(b.target - coalesce(c.n, 0), 0)::BIGINT AS shortfall
FROM banks b LEFT JOIN r ON r.bank = b.bank LEFT JOIN c ON c.bank = b.bank
