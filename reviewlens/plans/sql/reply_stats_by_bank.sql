WITH r AS (
    SELECT a.bank_name AS bank, f."at" AS review_at, f.replied_at,
           coalesce(regexp_matches(f.reply_content, '[^\t-\r\x1c-\x20\x85\p{Z}]'), false) AS replied
    FROM feed_reviews f JOIN app_registry a ON f.app_id = a.app_id AND f.lang = a.lang AND f.country = a.country
)
SELECT bank, count(*)::BIGINT AS reviews, count(*) FILTER (WHERE replied)::BIGINT AS replied,
       count(*) FILTER (WHERE replied)::DOUBLE / count(*) AS reply_rate,
       avg(CASE WHEN replied AND review_at IS NOT NULL AND replied_at IS NOT NULL AND replied_at >= review_at
                THEN (epoch_us(replied_at) - epoch_us(review_at)) / 3.6e9 END) AS avg_reply_hours
FROM r GROUP BY bank
