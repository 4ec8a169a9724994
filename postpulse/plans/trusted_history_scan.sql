SELECT line ->> '$.id' AS id, line ->> '$.author_id' AS author_id, line ->> '$.created_at' AS created_at, line ->> '$.text' AS text, ingest_date
FROM landed_records
WHERE regexp_matches(path, '\d{4}-\d{2}-\d{2}/posts/') AND ingest_date BETWEEN DATE '2024-03-10' AND DATE '2024-06-23'
  AND json_valid(line) AND json_type(line) = 'OBJECT'
