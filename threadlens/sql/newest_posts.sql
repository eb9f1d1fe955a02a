-- Each community's 100 newest posts over all landed fetches (ties: smaller id first).
WITH p AS (SELECT * FROM post_feed QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC NULLS LAST, ups DESC NULLS LAST, subreddit DESC NULLS LAST, author DESC NULLS LAST, title DESC NULLS LAST, selftext DESC NULLS LAST, downs DESC NULLS LAST, created_utc DESC NULLS LAST, url DESC NULLS LAST, num_comments DESC NULLS LAST) = 1)
SELECT lower(subreddit) AS community, id AS submission_id, to_timestamp(created_utc) AS submission_created_time,
       CAST(rank AS INTEGER) AS rank
FROM (SELECT *, row_number() OVER (PARTITION BY lower(subreddit) ORDER BY created_utc DESC, id ASC) AS rank FROM p)
WHERE rank <= 100
