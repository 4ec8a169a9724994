-- One row per post element of every page row, with its zero-based position.
SELECT search_id, page_no, CAST(pos AS INTEGER) AS position, data[pos + 1].id AS id, data[pos + 1].author_id AS author_id,
       data[pos + 1].created_at AS created_at, data[pos + 1]."text" AS "text"
FROM (SELECT *, unnest(range(len(data))) AS pos FROM search_pages WHERE data IS NOT NULL)
