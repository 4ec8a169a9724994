-- One row per included author of every page row, with its zero-based position.
SELECT search_id, page_no, CAST(pos AS INTEGER) AS position, u[pos + 1].id AS id, u[pos + 1].name AS name,
       u[pos + 1].username AS username, u[pos + 1].description AS description
FROM (SELECT search_id, page_no, includes.users AS u, unnest(range(len(includes.users))) AS pos
      FROM search_pages WHERE includes.users IS NOT NULL)
