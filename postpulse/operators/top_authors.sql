-- The ten authors with the most distinct posts; ties by smaller author id.
WITH p AS (SELECT DISTINCT id, author_id, created_at, "text" FROM posts WHERE author_id IS NOT NULL),
c AS (SELECT author_id, count(*) AS n_posts FROM p GROUP BY author_id),
t AS (SELECT sum(n_posts) AS total FROM c)
SELECT CAST(row_number() OVER (ORDER BY n_posts DESC, author_id ASC) AS INTEGER) AS rank_no,
       author_id, n_posts, n_posts / total AS share
FROM c, t ORDER BY n_posts DESC, author_id ASC LIMIT 10
