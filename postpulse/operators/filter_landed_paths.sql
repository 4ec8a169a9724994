-- Lines of files whose path sorts after 'raw/2024-05-01' and contains 'posts'.
SELECT path, byte_pos, ingest_date FROM landed_records
WHERE path > 'raw/2024-05-01' AND contains(path, 'posts')
