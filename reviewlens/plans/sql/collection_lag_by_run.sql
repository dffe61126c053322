SELECT f.run_id, r.app_id, r.status, timezone('UTC', r.started_at) AS started_at, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE f.at < r.started_at - INTERVAL 30 DAY)::BIGINT AS late_rows,
       count(*) FILTER (WHERE f.at IS NULL)::BIGINT AS missing_time,
       timezone('UTC', min(f.at)) AS oldest_at
FROM feed_reviews f LEFT JOIN fetch_runs r ON r.run_id = f.run_id
GROUP BY f.run_id, r.app_id, r.status, r.started_at
