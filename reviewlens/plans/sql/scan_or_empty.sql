WITH rows AS (
    SELECT f.app_id, count(*) AS n FROM feed_reviews f
    JOIN app_registry a ON f.app_id = a.app_id AND f.lang = a.lang AND f.country = a.country GROUP BY f.app_id
),
failed AS (SELECT app_id, count(*) AS n FROM fetch_runs WHERE status = 'error' GROUP BY app_id)
SELECT a.app_id, a.bank_name AS bank, coalesce(r.n, 0)::BIGINT AS rows, coalesce(x.n, 0)::BIGINT AS failed_runs
FROM app_registry a LEFT JOIN rows r ON r.app_id = a.app_id LEFT JOIN failed x ON x.app_id = a.app_id
