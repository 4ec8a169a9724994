-- Authors with two or more distinct (name, username, description) versions.
WITH v AS (SELECT DISTINCT id, name, username, description FROM authors),
c AS (SELECT id, count(*) AS n_versions, count(DISTINCT username) > 1 AS username_changed
      FROM v GROUP BY id HAVING count(*) >= 2),
d AS (SELECT id, count(*) AS n_deliveries, min(ingest_date) AS first_ingest, max(ingest_date) AS last_ingest
      FROM authors GROUP BY id)
SELECT c.id, n_versions, n_deliveries, first_ingest, last_ingest, username_changed FROM c JOIN d USING (id)
