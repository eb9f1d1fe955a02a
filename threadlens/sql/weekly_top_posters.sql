-- The five most active posting authors of each ISO week.
WITH p AS (SELECT * FROM post_feed QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC NULLS LAST, ups DESC NULLS LAST, subreddit DESC NULLS LAST, author DESC NULLS LAST, title DESC NULLS LAST, selftext DESC NULLS LAST, downs DESC NULLS LAST, created_utc DESC NULLS LAST, url DESC NULLS LAST, num_comments DESC NULLS LAST) = 1),
n AS (
    SELECT CAST(date_trunc('week', to_timestamp(created_utc)) AS DATE) AS week, author.name AS author, count(*) AS n_posts
    FROM p WHERE author.name IS NOT NULL GROUP BY ALL
),
r AS (SELECT *, row_number() OVER (PARTITION BY week ORDER BY n_posts DESC, author ASC) AS rank FROM n)
SELECT week, CAST(rank AS INTEGER) AS rank, author, CAST(n_posts AS BIGINT) AS n_posts FROM r WHERE rank <= 5
