SELECT regexp_extract(path, '\d{4}-\d{2}-\d{2}/([^/]+)/', 1) AS entity, ingest_date, line
FROM landed_records
WHERE json_valid(line) AND json_type(line) = 'OBJECT'
  AND coalesce(try_cast(json_extract_string(line, CASE WHEN path LIKE '%/posts/%' THEN '$.author_id' ELSE '$.id' END) AS BIGINT) <> 3141592653, true)
