-- Delivered authors of distinct posts carrying #EmberCrown, with their post counts.
WITH p AS (SELECT DISTINCT id, author_id, created_at, "text" FROM posts
           WHERE regexp_matches("text", '(?i)(^|[^\pL\p{Nd}_])#embercrown([^\pL\p{Nd}_]|$)')),
c AS (SELECT author_id, count(*) AS n_posts FROM p GROUP BY author_id),
a AS (SELECT id, name, username, description FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingest_date DESC NULLS LAST,
         name ASC NULLS LAST, username ASC NULLS LAST, description ASC NULLS LAST) AS rn
  FROM authors) WHERE rn = 1)
SELECT a.id, a.name, a.username, a.description, c.n_posts FROM a JOIN c ON c.author_id = a.id
