-- How soon after its post each comment arrives, bucketed, per community.
WITH p AS (SELECT * FROM post_feed QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC NULLS LAST, ups DESC NULLS LAST, subreddit DESC NULLS LAST, author DESC NULLS LAST, title DESC NULLS LAST, selftext DESC NULLS LAST, downs DESC NULLS LAST, created_utc DESC NULLS LAST, url DESC NULLS LAST, num_comments DESC NULLS LAST) = 1),
c AS (SELECT * FROM comment_feed QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC NULLS LAST, ups DESC NULLS LAST, submission_id DESC NULLS LAST, parent_comment_id DESC NULLS LAST, author DESC NULLS LAST, body DESC NULLS LAST, downs DESC NULLS LAST, created_utc DESC NULLS LAST) = 1),
b AS (
    SELECT lower(p.subreddit) AS community,
           CASE WHEN c.created_utc - p.created_utc < 0 THEN 'before_post'
                WHEN c.created_utc - p.created_utc < 3600 THEN '<1h'
                WHEN c.created_utc - p.created_utc < 21600 THEN '1-6h'
                WHEN c.created_utc - p.created_utc < 86400 THEN '6-24h'
                WHEN c.created_utc - p.created_utc < 604800 THEN '1-7d'
                ELSE '>7d' END AS bucket
    FROM c JOIN p ON c.submission_id = p.id
)
SELECT community, bucket, CAST(count(*) AS BIGINT) AS n_comments,
       count(*) / sum(count(*)) OVER (PARTITION BY community) AS share
FROM b GROUP BY community, bucket
