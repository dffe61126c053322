SELECT f.ingest_seq, f.app_id, a.bank_name AS bank, f.lang, f.country, f.content, f.score, timezone('UTC', f.at) AS at
FROM feed_reviews f JOIN app_registry a ON f.app_id = a.app_id
