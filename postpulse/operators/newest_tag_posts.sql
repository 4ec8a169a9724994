-- The 20,000 newest distinct posts carrying #EmberCrown.
WITH p AS (SELECT DISTINCT id, author_id, created_at, "text" FROM posts
           WHERE regexp_matches("text", '(?i)(^|[^\pL\p{Nd}_])#embercrown([^\pL\p{Nd}_]|$)'))
SELECT CAST(row_number() OVER (ORDER BY created_at DESC NULLS LAST, id DESC, "text" ASC, author_id ASC NULLS LAST) AS INTEGER) AS rank_no,
       id, author_id, created_at, "text"
FROM p ORDER BY rank_no LIMIT 20000
