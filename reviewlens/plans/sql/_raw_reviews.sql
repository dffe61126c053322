raw_reviews AS (
    SELECT f.ingest_seq,
           f.content AS review_text,
           f.score AS rating,
           timezone('UTC', f.at) AS date,
           a.store AS source,
           a.bank_name AS bank,
           a.position
    FROM feed_reviews f
    JOIN app_registry a
      ON f.app_id = a.app_id AND f.lang = a.lang AND f.country = a.country
)
