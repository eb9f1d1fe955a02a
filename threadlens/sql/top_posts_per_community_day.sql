-- Each community's three most upvoted posts of each UTC day.
WITH p AS (SELECT * FROM post_feed QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC NULLS LAST, ups DESC NULLS LAST, subreddit DESC NULLS LAST, author DESC NULLS LAST, title DESC NULLS LAST, selftext DESC NULLS LAST, downs DESC NULLS LAST, created_utc DESC NULLS LAST, url DESC NULLS LAST, num_comments DESC NULLS LAST) = 1),
r AS (
    SELECT lower(subreddit) AS community, CAST(to_timestamp(created_utc) AS DATE) AS day, id, ups,
           row_number() OVER (PARTITION BY lower(subreddit), CAST(to_timestamp(created_utc) AS DATE) ORDER BY ups DESC, id ASC) AS rank
    FROM p
)
SELECT community, day, CAST(rank AS INTEGER) AS rank, id AS submission_id, ups FROM r WHERE rank <= 3
