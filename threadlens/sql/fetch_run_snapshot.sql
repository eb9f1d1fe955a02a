-- The newest 100 posts of the community with the most posts, as of the latest landing, at most 15 days old.
WITH params AS (SELECT max(fetched_at) AS as_of FROM post_feed),
comm AS (SELECT lower(subreddit) AS c FROM post_feed GROUP BY 1 ORDER BY count(DISTINCT id) DESC, 1 LIMIT 1),
run AS (SELECT comm.c, strftime(params.as_of, '%Y%m%d') AS r, params.as_of FROM params, comm),
v AS (
    SELECT p.* FROM post_feed p, run WHERE p.fetched_at <= run.as_of AND lower(p.subreddit) = run.c
    QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY fetched_at DESC NULLS LAST, ups DESC NULLS LAST, subreddit DESC NULLS LAST, author DESC NULLS LAST, title DESC NULLS LAST, selftext DESC NULLS LAST, downs DESC NULLS LAST, created_utc DESC NULLS LAST, url DESC NULLS LAST, num_comments DESC NULLS LAST) = 1
),
top AS (SELECT * FROM v ORDER BY created_utc DESC, id ASC LIMIT 100),
sel AS (SELECT top.* FROM top, run WHERE (epoch(run.as_of) - top.created_utc) / 86400.0 <= 15),
snap_posts AS (
    SELECT id AS submission_id, author.name AS submission_author, title AS submission_title,
           replace(selftext, ',', '') AS submission_text, ups AS submission_upvotes, downs AS submission_downvotes,
           to_timestamp(created_utc) AS submission_created_time, url AS submission_url
    FROM sel
),
cv AS (
    SELECT c.* FROM comment_feed c, run WHERE c.fetched_at <= run.as_of
    QUALIFY row_number() OVER (PARTITION BY c.id ORDER BY fetched_at DESC NULLS LAST, ups DESC NULLS LAST, submission_id DESC NULLS LAST, parent_comment_id DESC NULLS LAST, author DESC NULLS LAST, body DESC NULLS LAST, downs DESC NULLS LAST, created_utc DESC NULLS LAST) = 1
),
snap_comments AS (
    SELECT cv.submission_id, cv.id AS comment_id, cv.author.name AS comment_author, replace(cv.body, ',', '') AS comment_text,
           cv.ups AS comment_upvotes, cv.downs AS comment_downvotes, to_timestamp(cv.created_utc) AS comment_created_time,
           sel.url AS comment_url
    FROM cv JOIN sel ON cv.submission_id = sel.id
    WHERE cv.parent_comment_id IS NULL
)
SELECT * FROM snap_posts
