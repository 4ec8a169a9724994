-- Every (page, kind) of broken expectation among the landed page rows.
WITH r AS (SELECT *, list_transform(includes.users, lambda x: x.id) AS ids FROM search_pages),
f AS (SELECT search_id, page_no, meta IS NULL AS no_meta, data IS NULL AS no_data,
             meta IS NOT NULL AND meta.result_count IS DISTINCT FROM coalesce(len(data), 0) AS mism,
             coalesce(len(list_filter(data, lambda x: x.author_id IS NULL
                                      OR NOT coalesce(list_contains(ids, x.author_id), false))), 0) > 0 AS miss
      FROM r),
g AS (SELECT search_id, page_no, count(*) AS n_rows, bool_or(no_meta) AS no_meta, bool_or(no_data) AS no_data,
             bool_or(mism) AS mism, bool_or(miss) AS miss FROM f GROUP BY ALL),
gg AS (SELECT *, page_no <> row_number() OVER (PARTITION BY search_id ORDER BY page_no) - 1 AS gap FROM g)
SELECT search_id, page_no, 'no_meta' AS kind, n_rows FROM gg WHERE no_meta
UNION ALL SELECT search_id, page_no, 'no_data', n_rows FROM gg WHERE no_data
UNION ALL SELECT search_id, page_no, 'count_mismatch', n_rows FROM gg WHERE mism
UNION ALL SELECT search_id, page_no, 'repeated', n_rows FROM gg WHERE n_rows > 1
UNION ALL SELECT search_id, page_no, 'missing_author', n_rows FROM gg WHERE miss
UNION ALL SELECT search_id, page_no, 'page_gap', n_rows FROM gg WHERE gap
