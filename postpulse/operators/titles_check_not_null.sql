-- (id, column) for NULLs in the NOT NULL columns.
SELECT id, 'id' AS column_name FROM titles WHERE id IS NULL
UNION ALL SELECT id, 'id_movie' FROM titles WHERE id_movie IS NULL
UNION ALL SELECT id, 'title' FROM titles WHERE title IS NULL
