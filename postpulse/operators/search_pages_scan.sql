-- One summary row per landed page row.
SELECT search_id, query, page_no, fetched_at,
       CAST(coalesce(len(data), 0) AS INTEGER) AS n_posts, CAST(coalesce(len(includes.users), 0) AS INTEGER) AS n_users,
       meta.next_token AS next_token, meta IS NOT NULL AS has_meta, meta.result_count AS result_count
FROM search_pages
