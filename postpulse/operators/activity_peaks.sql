WITH p AS (SELECT DISTINCT id, author_id, created_at, text FROM posts WHERE created_at IS NOT NULL),
b AS (SELECT time_bucket(INTERVAL 10 MINUTE, created_at) AS bucket, count(*) AS n FROM p GROUP BY 1),
averaged AS (
    SELECT *, coalesce(sum(n) OVER (ORDER BY bucket RANGE BETWEEN INTERVAL 1440 MINUTE PRECEDING AND INTERVAL 10 MINUTE PRECEDING), 0) / 144 AS average,
           min(bucket) OVER () AS earliest
    FROM b),
busy AS (
    SELECT bucket, n, bucket - INTERVAL 10 MINUTE * row_number() OVER (ORDER BY bucket) AS peak
    FROM averaged WHERE n >= 3 AND n > 3 * average AND bucket >= earliest + INTERVAL 24 HOUR)
SELECT min(bucket) AS peak_start, max(bucket) + INTERVAL 10 MINUTE AS peak_end, sum(n)::BIGINT AS n_posts,
       (SELECT count(DISTINCT author_id) FROM p WHERE created_at >= min(bucket) AND created_at < max(bucket) + INTERVAL 10 MINUTE) AS n_authors,
       arg_max(bucket, (n, -epoch_us(bucket))) AS top_bucket
FROM busy GROUP BY peak
