-- Deleted authors and removed bodies among comments per community and UTC day.
WITH p AS (SELECT * FROM post_feed QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC NULLS LAST, ups DESC NULLS LAST, subreddit DESC NULLS LAST, author DESC NULLS LAST, title DESC NULLS LAST, selftext DESC NULLS LAST, downs DESC NULLS LAST, created_utc DESC NULLS LAST, url DESC NULLS LAST, num_comments DESC NULLS LAST) = 1),
c AS (SELECT * FROM comment_feed QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC NULLS LAST, ups DESC NULLS LAST, submission_id DESC NULLS LAST, parent_comment_id DESC NULLS LAST, author DESC NULLS LAST, body DESC NULLS LAST, downs DESC NULLS LAST, created_utc DESC NULLS LAST) = 1)
SELECT lower(p.subreddit) AS community, CAST(to_timestamp(c.created_utc) AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS n_comments,
       CAST(count(*) FILTER (WHERE c.author IS NULL) AS BIGINT) AS n_deleted_author,
       CAST(count(*) FILTER (WHERE c.body IN ('[deleted]', '[removed]')) AS BIGINT) AS n_removed_body,
       count(*) FILTER (WHERE c.author IS NULL OR c.body IN ('[deleted]', '[removed]')) / count(*) AS deleted_share
FROM c LEFT JOIN p ON c.submission_id = p.id
GROUP BY ALL
