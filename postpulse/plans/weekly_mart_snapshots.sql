-- Totals of the 10-minute mart built from the posts delivered up to each batch date.
WITH w AS (SELECT DISTINCT ingest_date AS as_of FROM posts),
p AS (SELECT id, author_id, created_at, "text", min(ingest_date) AS first_batch FROM posts
      GROUP BY id, author_id, created_at, "text"),
a AS (SELECT DISTINCT id FROM authors),
pb AS (SELECT date_trunc('minute', created_at) - (CAST(extract(minute FROM created_at) AS INTEGER) % 10) * INTERVAL 1 MINUTE AS bucket,
              a.id AS uid, first_batch FROM p LEFT JOIN a ON a.id = p.author_id),
x AS (SELECT w.as_of, pb.bucket, count(*) AS n, count(DISTINCT uid) AS u
      FROM w JOIN pb ON pb.first_batch <= w.as_of GROUP BY w.as_of, pb.bucket)
SELECT as_of, count(*) AS n_buckets, CAST(sum(n) AS BIGINT) AS total_tweets, CAST(sum(u) AS BIGINT) AS total_users
FROM x GROUP BY as_of ORDER BY as_of
