-- Trailing seven-day post and comment counts per community for every day of the feeds' span.
WITH p AS (SELECT * FROM post_feed QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC NULLS LAST, ups DESC NULLS LAST, subreddit DESC NULLS LAST, author DESC NULLS LAST, title DESC NULLS LAST, selftext DESC NULLS LAST, downs DESC NULLS LAST, created_utc DESC NULLS LAST, url DESC NULLS LAST, num_comments DESC NULLS LAST) = 1),
c AS (SELECT * FROM comment_feed QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC NULLS LAST, ups DESC NULLS LAST, submission_id DESC NULLS LAST, parent_comment_id DESC NULLS LAST, author DESC NULLS LAST, body DESC NULLS LAST, downs DESC NULLS LAST, created_utc DESC NULLS LAST) = 1),
rows AS (
    SELECT 'post' AS kind, lower(subreddit) AS community, created_utc FROM p
    UNION ALL
    SELECT 'comment', lower(p.subreddit), c.created_utc FROM c JOIN p ON c.submission_id = p.id
),
counts AS (
    SELECT community, CAST(to_timestamp(created_utc) AS DATE) AS day,
           count(*) FILTER (WHERE kind = 'post') AS n_posts, count(*) FILTER (WHERE kind = 'comment') AS n_comments
    FROM rows GROUP BY ALL
),
span AS (
    SELECT min(d) AS d0, max(d) AS d1 FROM (
        SELECT CAST(to_timestamp(created_utc) AS DATE) AS d FROM post_feed
        UNION ALL SELECT CAST(to_timestamp(created_utc) AS DATE) FROM comment_feed)
),
grid AS (
    SELECT community, CAST(unnest(generate_series(span.d0, span.d1, INTERVAL 1 DAY)) AS DATE) AS day
    FROM (SELECT DISTINCT lower(subreddit) AS community FROM p), span
),
dense AS (
    SELECT g.community, g.day, coalesce(n_posts, 0) AS n_posts, coalesce(n_comments, 0) AS n_comments
    FROM grid g LEFT JOIN counts USING (community, day)
)
SELECT community, day,
       CAST(sum(n_posts) OVER w AS BIGINT) AS posts_7d,
       CAST(sum(n_comments) OVER w AS BIGINT) AS comments_7d
FROM dense
WINDOW w AS (PARTITION BY community ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
