-- Per matched author with timed posts: distinct posts, distinct buckets, first and last bucket.
WITH p AS (SELECT DISTINCT id, author_id, created_at, "text" FROM posts WHERE created_at IS NOT NULL),
a AS (SELECT DISTINCT id FROM authors),
pb AS (SELECT date_trunc('minute', created_at)
              - (CAST(extract(minute FROM created_at) AS INTEGER) % 10) * INTERVAL 1 MINUTE AS bucket,
              p.author_id FROM p JOIN a ON a.id = p.author_id)
SELECT author_id, count(*) AS n_posts, count(DISTINCT bucket) AS n_buckets,
       min(bucket) AS first_bucket, max(bucket) AS last_bucket
FROM pb GROUP BY author_id
