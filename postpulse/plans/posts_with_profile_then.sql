WITH p AS (SELECT DISTINCT id, author_id, created_at, text FROM posts),
a AS (SELECT id, name, username, description, ingest_date FROM authors
      QUALIFY row_number() OVER (PARTITION BY id, ingest_date ORDER BY name NULLS LAST, username NULLS LAST, description NULLS LAST) = 1)
SELECT p.id, p.author_id, p.created_at, p.text, a.name, a.username, a.description, a.ingest_date AS profile_date
FROM p LEFT JOIN a ON a.id = p.author_id
QUALIFY row_number() OVER (PARTITION BY p.id, p.author_id, p.created_at, p.text
                           ORDER BY coalesce(a.ingest_date <= p.created_at::DATE, true) DESC,
                                    CASE WHEN coalesce(a.ingest_date <= p.created_at::DATE, true) THEN -epoch(a.ingest_date) ELSE epoch(a.ingest_date) END) = 1
