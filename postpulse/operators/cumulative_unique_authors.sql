-- Per non-NULL 10-minute bucket: matched authors first seen there, and distinct matched authors so far.
WITH p AS (SELECT DISTINCT id, author_id, created_at, "text" FROM posts WHERE created_at IS NOT NULL),
a AS (SELECT DISTINCT id FROM authors),
pb AS (SELECT date_trunc('minute', created_at)
              - (CAST(extract(minute FROM created_at) AS INTEGER) % 10) * INTERVAL 1 MINUTE AS bucket,
              a.id AS uid FROM p LEFT JOIN a ON a.id = p.author_id),
firsts AS (SELECT uid, min(bucket) AS bucket FROM pb WHERE uid IS NOT NULL GROUP BY uid),
buckets AS (SELECT DISTINCT bucket FROM pb),
n AS (SELECT b.bucket, count(f.uid) AS new_users FROM buckets b LEFT JOIN firsts f ON f.bucket = b.bucket GROUP BY b.bucket)
SELECT bucket AS trunc_10_minute, new_users,
  CAST(sum(new_users) OVER (ORDER BY bucket ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cum_users
FROM n ORDER BY bucket
