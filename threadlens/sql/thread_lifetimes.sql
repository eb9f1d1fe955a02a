-- Survival of threads per community and age in days; threads quiet for at most 7 days count as open.
WITH p AS (SELECT * FROM post_feed QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC NULLS LAST, ups DESC NULLS LAST, subreddit DESC NULLS LAST, author DESC NULLS LAST, title DESC NULLS LAST, selftext DESC NULLS LAST, downs DESC NULLS LAST, created_utc DESC NULLS LAST, url DESC NULLS LAST, num_comments DESC NULLS LAST) = 1),
c AS (SELECT * FROM comment_feed QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC NULLS LAST, ups DESC NULLS LAST, submission_id DESC NULLS LAST, parent_comment_id DESC NULLS LAST, author DESC NULLS LAST, body DESC NULLS LAST, downs DESC NULLS LAST, created_utc DESC NULLS LAST) = 1),
t AS (
    SELECT p.id, lower(any_value(p.subreddit)) AS community, max(c.created_utc) AS last,
           greatest(CAST(floor((max(c.created_utc) - any_value(p.created_utc)) / 86400) AS INT), 0) AS age
    FROM c JOIN p ON c.submission_id = p.id
    WHERE c.created_utc <= epoch_us(c.fetched_at) / 1e6
    GROUP BY p.id
),
threads AS (SELECT *, (SELECT max(last) FROM t) - last > 7 * 86400 AS ended FROM t),
days AS (SELECT community, unnest(range(max(age) + 1)) AS age_days FROM threads GROUP BY community),
counts AS (
    SELECT d.community, d.age_days, count(*) AS n_threads, count(*) FILTER (WHERE t.ended AND t.age = d.age_days) AS n_ended
    FROM days d JOIN threads t ON t.community = d.community AND t.age >= d.age_days GROUP BY ALL
)
SELECT community, CAST(age_days AS INT) AS age_days, n_threads, n_ended,
       product(1 - n_ended / n_threads) OVER (PARTITION BY community ORDER BY age_days) AS survival
FROM counts
