-- Distinct comment ids and the latest fetch time per post.
SELECT submission_id, CAST(count(DISTINCT id) AS BIGINT) AS n_comments, max(fetched_at) AS last_fetched_at
FROM comment_feed GROUP BY submission_id
