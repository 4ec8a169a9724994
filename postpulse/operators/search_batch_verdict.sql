-- Per search: taken pages, their posts, and whether they form a loadable batch.
WITH u AS (SELECT * FROM search_pages QUALIFY row_number() OVER (PARTITION BY search_id, page_no ORDER BY fetched_at) = 1),
c AS (SELECT search_id, page_no, meta, data FROM u WHERE page_no BETWEEN 0 AND 199),
s AS (SELECT search_id, min(page_no) FILTER (WHERE meta IS NULL OR meta.next_token IS NULL) AS stop FROM c GROUP BY search_id),
t AS (SELECT c.* FROM c JOIN s USING (search_id) WHERE s.stop IS NULL OR c.page_no <= s.stop),
g AS (SELECT search_id, count(*) AS n_taken, sum(coalesce(len(data), 0)) AS n_posts, bool_or(meta IS NULL) AS no_meta,
             bool_or(meta IS NOT NULL AND meta.next_token IS NULL) AS ends FROM t GROUP BY search_id),
q AS (SELECT search_id, min(query) AS query FROM search_pages GROUP BY search_id)
SELECT q.search_id, q.query, CAST(coalesce(n_taken, 0) AS INTEGER) AS n_taken, CAST(coalesce(n_posts, 0) AS BIGINT) AS n_posts,
       CASE WHEN coalesce(no_meta, false) THEN 'no_meta' WHEN coalesce(n_posts, 0) = 0 THEN 'empty' ELSE 'accepted' END AS status,
       coalesce(ends, false) AS complete
FROM q LEFT JOIN g USING (search_id)
