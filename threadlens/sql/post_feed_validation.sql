-- Post feed rows that break a feed rule, one row per distinct (id, fetched_at, rule).
WITH ids AS (
    SELECT id,
           count(DISTINCT created_utc) + max(CASE WHEN created_utc IS NULL THEN 1 ELSE 0 END) > 1
           OR count(DISTINCT author) + max(CASE WHEN author IS NULL THEN 1 ELSE 0 END) > 1 AS conflict
    FROM post_feed GROUP BY id
),
r AS (
    SELECT p.id, p.fetched_at,
           [CASE WHEN p.created_utc > epoch_us(p.fetched_at) / 1000000.0 THEN 'created_after_fetch' END,
            CASE WHEN p.title IS NULL OR regexp_matches(p.title, '^[\t\n\x0B\f\r ]*$') THEN 'blank_title' END,
            CASE WHEN p.ups < 0 OR p.downs < 0 THEN 'negative_votes' END,
            CASE WHEN NOT coalesce(starts_with(p.url, 'http://') OR starts_with(p.url, 'https://'), false) THEN 'bad_url' END,
            CASE WHEN ids.conflict THEN 'id_conflict' END] AS rules
    FROM post_feed p JOIN ids ON ids.id = p.id
)
SELECT DISTINCT id, fetched_at, rule FROM (SELECT id, fetched_at, unnest(rules) AS rule FROM r) WHERE rule IS NOT NULL
