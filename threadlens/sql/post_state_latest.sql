-- Current state per post: latest fetch by fetched_at, ups, num_comments; fetch count and first fetch.
WITH s AS (
    SELECT *, min(fetched_at) OVER (PARTITION BY id) AS first_fetched_at
    FROM post_feed
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC NULLS LAST, ups DESC NULLS LAST, num_comments DESC NULLS LAST, subreddit DESC NULLS LAST, author DESC NULLS LAST, title DESC NULLS LAST, selftext DESC NULLS LAST, downs DESC NULLS LAST, created_utc DESC NULLS LAST, url DESC NULLS LAST) = 1
), n AS (
    SELECT id, count(DISTINCT fetched_at) AS n_fetches FROM post_feed GROUP BY id
)
SELECT s.id, lower(subreddit) AS community, author.name AS author_name, title, selftext, ups, downs, num_comments,
       to_timestamp(created_utc) AS created_time, url, fetched_at, first_fetched_at, CAST(n.n_fetches AS BIGINT) AS n_fetches
FROM s JOIN n ON s.id = n.id
