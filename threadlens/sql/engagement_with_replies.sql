-- Per post: top-level and all distinct feed comments, and upvotes per comment.
WITH p AS (SELECT * FROM post_feed QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC NULLS LAST, ups DESC NULLS LAST, subreddit DESC NULLS LAST, author DESC NULLS LAST, title DESC NULLS LAST, selftext DESC NULLS LAST, downs DESC NULLS LAST, created_utc DESC NULLS LAST, url DESC NULLS LAST, num_comments DESC NULLS LAST) = 1),
c AS (SELECT * FROM comment_feed QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC NULLS LAST, ups DESC NULLS LAST, submission_id DESC NULLS LAST, parent_comment_id DESC NULLS LAST, author DESC NULLS LAST, body DESC NULLS LAST, downs DESC NULLS LAST, created_utc DESC NULLS LAST) = 1),
pairs AS (SELECT DISTINCT submission_id, id FROM comment_feed),
n AS (
    SELECT pairs.submission_id, count(*) AS all_comments, count(*) FILTER (WHERE c.parent_comment_id IS NULL) AS top_level_comments
    FROM pairs JOIN c ON pairs.id = c.id GROUP BY pairs.submission_id
)
SELECT p.id AS submission_id, p.ups AS upvotes,
       CAST(coalesce(n.top_level_comments, 0) AS BIGINT) AS top_level_comments,
       CAST(coalesce(n.all_comments, 0) AS BIGINT) AS all_comments,
       CAST(p.ups AS DOUBLE) / nullif(coalesce(n.all_comments, 0), 0) AS upvote_comment_ratio
FROM p LEFT JOIN n ON p.id = n.submission_id
