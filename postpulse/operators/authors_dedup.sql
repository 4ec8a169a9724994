-- One row per author id: newest delivery, then name, username, description (NULLs last).
SELECT id, name, username, description FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingest_date DESC NULLS LAST,
         name ASC NULLS LAST, username ASC NULLS LAST, description ASC NULLS LAST) AS rn
  FROM authors) WHERE rn = 1
