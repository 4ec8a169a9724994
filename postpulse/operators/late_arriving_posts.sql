-- Per batch: distinct posts created before 21:00 seven days before the batch date.
WITH l AS (SELECT DISTINCT ingest_date, id, author_id, created_at, "text" FROM posts
           WHERE created_at < CAST(ingest_date - INTERVAL 7 DAY AS TIMESTAMP) + INTERVAL 21 HOUR),
g AS (SELECT ingest_date, count(*) AS n_late, min(created_at) AS oldest FROM l GROUP BY ingest_date)
SELECT ingest_date, n_late, oldest,
       CAST(floor(epoch(CAST(ingest_date AS TIMESTAMP) - oldest) / 86400) AS INTEGER) AS max_days_late
FROM g
