-- Distinct posts per UTC day and lower-cased hashtag, each tag counted once per post.
WITH p AS (SELECT DISTINCT id, author_id, created_at, "text" FROM posts),
t AS (SELECT CAST(created_at AS DATE) AS day, id, author_id, created_at, "text",
             unnest(list_distinct(list_transform(
               regexp_extract_all("text", '(?:^|[^\pL\p{Nd}_])#([\pL\p{Nd}_]+)', 1), lambda x: lower(x)))) AS hashtag
      FROM p)
SELECT day, hashtag, count(*) AS n_posts FROM t GROUP BY day, hashtag
