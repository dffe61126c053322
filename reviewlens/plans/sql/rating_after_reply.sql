WITH rows AS (SELECT f.*, a.bank_name AS bank FROM feed_reviews f JOIN app_registry a ON f.app_id = a.app_id AND f.lang = a.lang AND f.country = a.country),
versions AS (FROM rows QUALIFY row_number() OVER (PARTITION BY app_id, review_uid, "at" ORDER BY ingest_seq DESC) = 1),
edits AS (
    SELECT bank, app_id, review_uid, "at", lag("at") OVER w AS before, score - lag(score) OVER w AS change
    FROM versions WINDOW w AS (PARTITION BY app_id, review_uid ORDER BY "at" NULLS FIRST)
),
answered AS (
    SELECT bank, change, EXISTS (FROM rows r WHERE r.app_id = e.app_id AND r.review_uid = e.review_uid
                                 AND r.replied_at >= e.before AND r.replied_at < e."at") AS replied
    FROM edits e WHERE change IS NOT NULL AND before IS NOT NULL
)
SELECT bank, replied, count(*) AS edits, count(*) FILTER (WHERE change > 0) AS raised, count(*) FILTER (WHERE change = 0) AS kept,
       count(*) FILTER (WHERE change < 0) AS lowered, avg(change) AS avg_change
FROM answered GROUP BY bank, replied
