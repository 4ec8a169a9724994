-- Distinct posts per 10-minute bucket with distinct matched authors and running totals.
WITH p AS (SELECT DISTINCT id, author_id, created_at, "text" FROM posts),
a AS (SELECT DISTINCT id FROM authors),
j AS (SELECT p.created_at, a.id AS username_id FROM p LEFT JOIN a ON a.id = p.author_id),
b AS (SELECT date_trunc('minute', created_at)
             - (CAST(extract(minute FROM created_at) AS INTEGER) % 10) * INTERVAL 1 MINUTE AS trunc_10_minute,
             count(*) AS count_tweets, count(DISTINCT username_id) AS count_users
      FROM j GROUP BY 1)
SELECT trunc_10_minute, count_tweets, count_users,
  CAST(sum(count_tweets) OVER (ORDER BY trunc_10_minute ASC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS csum_tweets,
  CAST(sum(count_users) OVER (ORDER BY trunc_10_minute ASC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS csum_users
FROM b ORDER BY trunc_10_minute ASC NULLS LAST
