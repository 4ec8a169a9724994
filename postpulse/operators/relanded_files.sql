-- Files whose (byte_pos, line) content equals an earlier-sorting file of the same folder.
WITH f AS (SELECT path, regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, count(*) AS n_lines,
                  string_agg(CAST(byte_pos AS VARCHAR) || chr(1) || line, chr(2) ORDER BY byte_pos) AS content
           FROM landed_records GROUP BY path)
SELECT a.path, min(b.path) AS original_path, a.n_lines
FROM f a JOIN f b ON a.folder = b.folder AND a.content = b.content AND b.path < a.path
GROUP BY a.path, a.n_lines
