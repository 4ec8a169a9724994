-- Pages taken per search: candidates 0..199, up to and including the first one without a token.
WITH u AS (SELECT * FROM search_pages QUALIFY row_number() OVER (PARTITION BY search_id, page_no ORDER BY fetched_at) = 1),
c AS (SELECT search_id, page_no, meta IS NULL OR meta.next_token IS NULL AS stops FROM u WHERE page_no BETWEEN 0 AND 199),
s AS (SELECT search_id, min(page_no) FILTER (WHERE stops) AS stop FROM c GROUP BY search_id),
t AS (SELECT c.search_id, c.page_no FROM c JOIN s USING (search_id) WHERE s.stop IS NULL OR c.page_no <= s.stop)
SELECT search_id, page_no, page_no = max(page_no) OVER (PARTITION BY search_id) AS last_taken FROM t
