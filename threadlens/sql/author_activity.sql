-- Per author: posts, comments, communities and first and last activity.
WITH p AS (SELECT * FROM post_feed QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC NULLS LAST, ups DESC NULLS LAST, subreddit DESC NULLS LAST, author DESC NULLS LAST, title DESC NULLS LAST, selftext DESC NULLS LAST, downs DESC NULLS LAST, created_utc DESC NULLS LAST, url DESC NULLS LAST, num_comments DESC NULLS LAST) = 1),
c AS (SELECT * FROM comment_feed QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC NULLS LAST, ups DESC NULLS LAST, submission_id DESC NULLS LAST, parent_comment_id DESC NULLS LAST, author DESC NULLS LAST, body DESC NULLS LAST, downs DESC NULLS LAST, created_utc DESC NULLS LAST) = 1),
rows AS (
    SELECT 'post' AS kind, author.name AS author, lower(subreddit) AS community, created_utc FROM p
    UNION ALL
    SELECT 'comment', c.author.name, lower(p.subreddit), c.created_utc FROM c LEFT JOIN p ON c.submission_id = p.id
)
SELECT author,
       CAST(count(*) FILTER (WHERE kind = 'post') AS BIGINT) AS n_posts,
       CAST(count(*) FILTER (WHERE kind = 'comment') AS BIGINT) AS n_comments,
       CAST(count(DISTINCT community) AS BIGINT) AS n_communities,
       to_timestamp(min(created_utc)) AS first_seen, to_timestamp(max(created_utc)) AS last_seen
FROM rows WHERE author IS NOT NULL GROUP BY author
