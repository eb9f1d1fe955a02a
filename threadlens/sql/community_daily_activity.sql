-- Posts, comments and distinct active authors per community and UTC day.
WITH p AS (SELECT * FROM post_feed QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC NULLS LAST, ups DESC NULLS LAST, subreddit DESC NULLS LAST, author DESC NULLS LAST, title DESC NULLS LAST, selftext DESC NULLS LAST, downs DESC NULLS LAST, created_utc DESC NULLS LAST, url DESC NULLS LAST, num_comments DESC NULLS LAST) = 1),
c AS (SELECT * FROM comment_feed QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC NULLS LAST, ups DESC NULLS LAST, submission_id DESC NULLS LAST, parent_comment_id DESC NULLS LAST, author DESC NULLS LAST, body DESC NULLS LAST, downs DESC NULLS LAST, created_utc DESC NULLS LAST) = 1),
rows AS (
    SELECT 'post' AS kind, lower(subreddit) AS community, author.name AS author, created_utc FROM p
    UNION ALL
    SELECT 'comment', lower(p.subreddit), c.author.name, c.created_utc FROM c JOIN p ON c.submission_id = p.id
)
SELECT community, CAST(to_timestamp(created_utc) AS DATE) AS day,
       CAST(count(*) FILTER (WHERE kind = 'post') AS BIGINT) AS n_posts,
       CAST(count(*) FILTER (WHERE kind = 'comment') AS BIGINT) AS n_comments,
       CAST(count(DISTINCT author) AS BIGINT) AS n_active_authors
FROM rows GROUP BY ALL
