-- Distinct posts left-joined to one row per author.
WITH p AS (SELECT DISTINCT id, author_id, created_at, "text" FROM posts),
a AS (SELECT id, name, username, description FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingest_date DESC NULLS LAST,
         name ASC NULLS LAST, username ASC NULLS LAST, description ASC NULLS LAST) AS rn
  FROM authors) WHERE rn = 1)
SELECT p.id AS tweets_id, a.id AS username_id, a.username, a.name, a.description,
       p."text" AS tweet, p.created_at, p.author_id
FROM p LEFT JOIN a ON a.id = p.author_id
