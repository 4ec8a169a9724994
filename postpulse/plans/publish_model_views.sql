WITH p AS (SELECT DISTINCT id, author_id, created_at, text FROM posts),
a AS (SELECT DISTINCT id FROM authors)
SELECT 'posts_distinct' AS view_name, count(*) AS n_rows, count(DISTINCT author_id) AS n_authors FROM p
UNION ALL SELECT 'authors_dedup', count(*), count(DISTINCT id) FROM a
UNION ALL SELECT 'posts_with_authors', count(*), count(DISTINCT a.id) FROM p LEFT JOIN a ON a.id = p.author_id
