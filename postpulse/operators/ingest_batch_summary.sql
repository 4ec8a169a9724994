-- Per batch: rows, distinct posts, distinct ids, rows without author or time, ids new to that batch.
WITH g AS (SELECT ingest_date, id, author_id, created_at, "text", count(*) AS n FROM posts GROUP BY ALL),
b AS (SELECT ingest_date, sum(n) AS n_rows, count(*) AS n_distinct,
             coalesce(sum(n) FILTER (WHERE author_id IS NULL), 0) AS n_null_author,
             coalesce(sum(n) FILTER (WHERE created_at IS NULL), 0) AS n_null_time,
             count(DISTINCT id) AS n_ids FROM g GROUP BY ingest_date),
f AS (SELECT id, min(ingest_date) AS ingest_date FROM posts GROUP BY id),
nn AS (SELECT ingest_date, count(*) AS n_new FROM f GROUP BY ingest_date)
SELECT b.ingest_date, CAST(n_rows AS BIGINT) AS n_rows, n_distinct, n_ids,
       CAST(n_null_author AS BIGINT) AS n_null_author, CAST(n_null_time AS BIGINT) AS n_null_time,
       coalesce(n_new, 0) AS n_new
FROM b LEFT JOIN nn USING (ingest_date)
