-- Outside hosts linked by each community's link posts.
WITH p AS (SELECT * FROM post_feed QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC NULLS LAST, ups DESC NULLS LAST, subreddit DESC NULLS LAST, author DESC NULLS LAST, title DESC NULLS LAST, selftext DESC NULLS LAST, downs DESC NULLS LAST, created_utc DESC NULLS LAST, url DESC NULLS LAST, num_comments DESC NULLS LAST) = 1),
l AS (
    SELECT lower(subreddit) AS community, lower(regexp_extract(url, '://([^/:]*)', 1)) AS host
    FROM p WHERE NOT coalesce(contains(url, '/comments/' || id), false)
)
SELECT community, host, CAST(count(*) AS BIGINT) AS n_posts, count(*) / sum(count(*)) OVER (PARTITION BY community) AS share
FROM l GROUP BY community, host
