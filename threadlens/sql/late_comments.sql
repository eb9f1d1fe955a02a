-- Posts with comments made more than seven days after the post.
WITH p AS (SELECT * FROM post_feed QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC NULLS LAST, ups DESC NULLS LAST, subreddit DESC NULLS LAST, author DESC NULLS LAST, title DESC NULLS LAST, selftext DESC NULLS LAST, downs DESC NULLS LAST, created_utc DESC NULLS LAST, url DESC NULLS LAST, num_comments DESC NULLS LAST) = 1),
c AS (SELECT * FROM comment_feed QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC NULLS LAST, ups DESC NULLS LAST, submission_id DESC NULLS LAST, parent_comment_id DESC NULLS LAST, author DESC NULLS LAST, body DESC NULLS LAST, downs DESC NULLS LAST, created_utc DESC NULLS LAST) = 1)
SELECT p.id AS submission_id, CAST(count(*) AS BIGINT) AS n_comments,
       CAST(count(*) FILTER (WHERE c.created_utc - p.created_utc > 7 * 86400) AS BIGINT) AS n_late,
       max(c.created_utc - p.created_utc) / 86400.0 AS max_delay_days
FROM c JOIN p ON c.submission_id = p.id
GROUP BY p.id
HAVING count(*) FILTER (WHERE c.created_utc - p.created_utc > 7 * 86400) > 0
