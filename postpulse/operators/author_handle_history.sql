-- Each (author id, username) pair delivered, with its first and last delivery and delivery count.
SELECT id, username, min(ingest_date) AS first_ingest, max(ingest_date) AS last_ingest, count(*) AS n_deliveries
FROM authors GROUP BY id, username
