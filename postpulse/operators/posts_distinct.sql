-- Distinct four-column posts; DISTINCT treats NULLs as equal.
SELECT DISTINCT id, author_id, created_at, "text" FROM posts
