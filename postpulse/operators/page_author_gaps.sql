-- Page posts whose author id is not among the page's included author ids.
WITH u AS (SELECT * FROM search_pages QUALIFY row_number() OVER (PARTITION BY search_id, page_no ORDER BY fetched_at) = 1),
p AS (SELECT search_id, page_no, list_transform(includes.users, lambda x: x.id) AS ids, unnest(data) AS p
      FROM u WHERE data IS NOT NULL)
SELECT search_id, page_no, p.author_id AS author_id, count(*) AS n_posts FROM p
WHERE p.author_id IS NULL OR NOT coalesce(list_contains(ids, p.author_id), false)
GROUP BY ALL
