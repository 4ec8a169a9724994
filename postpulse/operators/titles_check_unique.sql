-- Non-NULL values of the unique columns held by more than one row.
SELECT 'id' AS column_name, CAST(id AS VARCHAR) AS value, count(*) AS n_rows FROM titles WHERE id IS NOT NULL
GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'id_movie', id_movie, count(*) FROM titles WHERE id_movie IS NOT NULL GROUP BY id_movie HAVING count(*) > 1
