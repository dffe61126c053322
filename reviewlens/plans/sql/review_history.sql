WITH rows AS (
    SELECT f.* FROM feed_reviews f JOIN app_registry a ON f.app_id = a.app_id AND f.lang = a.lang AND f.country = a.country
    QUALIFY row_number() OVER (PARTITION BY f.app_id, f.review_uid, f.at ORDER BY f.ingest_seq DESC) = 1
)
SELECT app_id, review_uid, (row_number() OVER w)::INTEGER AS version, content, score, score - lag(score) OVER w AS score_change,
       timezone('UTC', "at") AS valid_from, timezone('UTC', lead("at") OVER w) AS valid_to,
       lead(ingest_seq) OVER w IS NULL AS is_current
FROM rows WINDOW w AS (PARTITION BY app_id, review_uid ORDER BY "at" NULLS FIRST)
