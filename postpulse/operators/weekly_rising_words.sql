WITH p AS (
    SELECT date_trunc('week', created_at - INTERVAL 21 HOUR + INTERVAL 1 DAY) - INTERVAL 1 DAY + INTERVAL 21 HOUR AS week_start, text
    FROM (SELECT DISTINCT id, author_id, created_at, text FROM posts WHERE created_at IS NOT NULL)),
totals AS (SELECT week_start, count(*) AS total FROM p GROUP BY 1),
counts AS (
    SELECT week_start, word, count(*) AS n_posts
    FROM (SELECT week_start, unnest(list_distinct(list_transform(regexp_extract_all(text, '[\p{L}\p{M}\p{Nd}]+'), lambda w: lower(w)))) AS word FROM p)
    GROUP BY 1, 2),
risen AS (
    SELECT c.week_start, c.word, c.n_posts, c.n_posts / t.total AS share,
           c.n_posts / t.total - coalesce(b.n_posts / bt.total, 0) AS rise,
           c.n_posts::HUGEINT * coalesce(bt.total, 1) - coalesce(b.n_posts, 0)::HUGEINT * t.total AS exact
    FROM counts c JOIN totals t ON t.week_start = c.week_start
    LEFT JOIN totals bt ON bt.week_start = c.week_start - INTERVAL 7 DAY
    LEFT JOIN counts b ON b.week_start = c.week_start - INTERVAL 7 DAY AND b.word = c.word)
SELECT week_start, row_number() OVER (PARTITION BY week_start ORDER BY exact DESC, word) AS rank_no, word, n_posts, share, rise
FROM risen WHERE exact > 0 QUALIFY rank_no <= 20
