WITH r AS (
    SELECT f.*, a.target_count,
           row_number() OVER (PARTITION BY f.app_id ORDER BY f.at DESC NULLS LAST, f.ingest_seq) AS rn
    FROM feed_reviews f JOIN app_registry a ON f.app_id = a.app_id AND f.lang = a.lang AND f.country = a.country
)
SELECT ingest_seq, app_id, rn::INTEGER AS rank, timezone('UTC', "at") AS "at", score, content FROM r WHERE rn <= target_count
