-- Comment counts per community, ISO weekday and UTC hour.
WITH p AS (SELECT * FROM post_feed QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC NULLS LAST, ups DESC NULLS LAST, subreddit DESC NULLS LAST, author DESC NULLS LAST, title DESC NULLS LAST, selftext DESC NULLS LAST, downs DESC NULLS LAST, created_utc DESC NULLS LAST, url DESC NULLS LAST, num_comments DESC NULLS LAST) = 1),
c AS (SELECT * FROM comment_feed QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC NULLS LAST, ups DESC NULLS LAST, submission_id DESC NULLS LAST, parent_comment_id DESC NULLS LAST, author DESC NULLS LAST, body DESC NULLS LAST, downs DESC NULLS LAST, created_utc DESC NULLS LAST) = 1)
SELECT lower(p.subreddit) AS community, CAST(isodow(to_timestamp(c.created_utc)) AS INTEGER) AS weekday,
       CAST(hour(to_timestamp(c.created_utc)) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS n_comments
FROM c JOIN p ON c.submission_id = p.id
GROUP BY ALL
