-- Ids with two or more distinct (author_id, created_at, text) versions.
WITH v AS (SELECT DISTINCT id, author_id, created_at, "text" FROM posts),
c AS (SELECT id, count(*) AS n_versions, count(DISTINCT "text") AS n_texts FROM v GROUP BY id HAVING count(*) >= 2),
d AS (SELECT id, min(ingest_date) AS first_ingest, max(ingest_date) AS last_ingest FROM posts GROUP BY id)
SELECT c.id, n_versions, n_texts, first_ingest, last_ingest FROM c JOIN d USING (id)
