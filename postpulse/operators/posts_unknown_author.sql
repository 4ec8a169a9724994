-- Referenced author ids with no authors row, with their distinct posts and time range.
WITH p AS (SELECT DISTINCT id, author_id, created_at, "text" FROM posts WHERE author_id IS NOT NULL)
SELECT author_id, count(*) AS n_posts, min(created_at) AS first_seen, max(created_at) AS last_seen
FROM p WHERE author_id NOT IN (SELECT id FROM authors WHERE id IS NOT NULL)
GROUP BY author_id
