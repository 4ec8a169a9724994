-- Zero-based position of each line in its file by byte offset.
SELECT path, byte_pos, row_number() OVER (PARTITION BY path ORDER BY byte_pos) - 1 AS row_index
FROM landed_records
