SELECT f.app_id, f.app_version, count(*)::BIGINT AS reviews,
       CASE WHEN count(f.score) > 0 THEN
           ((sign(sum(f.score)) * ((abs(sum(f.score)) * 200 + count(f.score)) // (2 * count(f.score))))::DECIMAL(18, 0) / 100)::DECIMAL(10, 2)
       END AS avg_rating,
       count(*) FILTER (WHERE f.score <= 2)::BIGINT AS low_ratings
FROM feed_reviews f JOIN app_registry a ON f.app_id = a.app_id AND f.lang = a.lang AND f.country = a.country
GROUP BY f.app_id, f.app_version
