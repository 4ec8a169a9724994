-- Text values longer than their declared limit, counted in code points without trailing spaces.
SELECT id, 'id_movie' AS column_name, 50 AS max_length, CAST(length(rtrim(id_movie, ' ')) AS INTEGER) AS length FROM titles WHERE length(rtrim(id_movie, ' ')) > 50
UNION ALL SELECT id, 'title' AS column_name, 255 AS max_length, CAST(length(rtrim(title, ' ')) AS INTEGER) AS length FROM titles WHERE length(rtrim(title, ' ')) > 255
UNION ALL SELECT id, 'type' AS column_name, 50 AS max_length, CAST(length(rtrim(type, ' ')) AS INTEGER) AS length FROM titles WHERE length(rtrim(type, ' ')) > 50
UNION ALL SELECT id, 'description' AS column_name, 50000 AS max_length, CAST(length(rtrim(description, ' ')) AS INTEGER) AS length FROM titles WHERE length(rtrim(description, ' ')) > 50000
UNION ALL SELECT id, 'age_certification' AS column_name, 255 AS max_length, CAST(length(rtrim(age_certification, ' ')) AS INTEGER) AS length FROM titles WHERE length(rtrim(age_certification, ' ')) > 255
UNION ALL SELECT id, 'genres' AS column_name, 1000 AS max_length, CAST(length(rtrim(genres, ' ')) AS INTEGER) AS length FROM titles WHERE length(rtrim(genres, ' ')) > 1000
UNION ALL SELECT id, 'production_country' AS column_name, 55 AS max_length, CAST(length(rtrim(production_country, ' ')) AS INTEGER) AS length FROM titles WHERE length(rtrim(production_country, ' ')) > 55
UNION ALL SELECT id, 'imdb_id' AS column_name, 50 AS max_length, CAST(length(rtrim(imdb_id, ' ')) AS INTEGER) AS length FROM titles WHERE length(rtrim(imdb_id, ' ')) > 50
UNION ALL SELECT id, 'genres_transformed' AS column_name, 255 AS max_length, CAST(length(rtrim(genres_transformed, ' ')) AS INTEGER) AS length FROM titles WHERE length(rtrim(genres_transformed, ' ')) > 255
UNION ALL SELECT id, 'production_country_transformed' AS column_name, 50 AS max_length, CAST(length(rtrim(production_country_transformed, ' ')) AS INTEGER) AS length FROM titles WHERE length(rtrim(production_country_transformed, ' ')) > 50
