-- Seconds from each post to its first comment.
WITH p AS (SELECT * FROM post_feed QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC NULLS LAST, ups DESC NULLS LAST, subreddit DESC NULLS LAST, author DESC NULLS LAST, title DESC NULLS LAST, selftext DESC NULLS LAST, downs DESC NULLS LAST, created_utc DESC NULLS LAST, url DESC NULLS LAST, num_comments DESC NULLS LAST) = 1),
c AS (SELECT * FROM comment_feed QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC NULLS LAST, ups DESC NULLS LAST, submission_id DESC NULLS LAST, parent_comment_id DESC NULLS LAST, author DESC NULLS LAST, body DESC NULLS LAST, downs DESC NULLS LAST, created_utc DESC NULLS LAST) = 1),
n AS (SELECT submission_id, count(*) AS n, min(created_utc) AS first_c FROM c GROUP BY submission_id)
SELECT p.id AS submission_id, lower(p.subreddit) AS community, CAST(coalesce(n.n, 0) AS BIGINT) AS n_comments,
       CAST(floor(n.first_c - p.created_utc) AS BIGINT) AS first_response_seconds
FROM p LEFT JOIN n ON n.submission_id = p.id
