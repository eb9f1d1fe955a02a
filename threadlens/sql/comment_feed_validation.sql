-- Comment feed rows that break a feed rule, one row per distinct (id, fetched_at, submission_id, rule).
WITH parents AS (SELECT id AS pid, min(submission_id) AS pmin, max(submission_id) AS pmax FROM comment_feed GROUP BY id),
posts AS (SELECT DISTINCT id AS known FROM post_feed),
r AS (
    SELECT c.id, c.fetched_at, c.submission_id,
           [CASE WHEN posts.known IS NULL THEN 'missing_post' END,
            CASE WHEN c.created_utc > epoch_us(c.fetched_at) / 1000000.0 THEN 'created_after_fetch' END,
            CASE WHEN c.parent_comment_id = c.id THEN 'self_parent' END,
            CASE WHEN c.parent_comment_id IS NOT NULL AND parents.pid IS NULL THEN 'missing_parent' END,
            CASE WHEN parents.pid IS NOT NULL AND (parents.pmin IS DISTINCT FROM c.submission_id OR parents.pmax IS DISTINCT FROM c.submission_id) THEN 'parent_other_post' END,
            CASE WHEN c.body IS NULL THEN 'null_body' END] AS rules
    FROM comment_feed c
    LEFT JOIN posts ON posts.known = c.submission_id
    LEFT JOIN parents ON parents.pid = c.parent_comment_id
)
SELECT DISTINCT id, fetched_at, submission_id, rule
FROM (SELECT id, fetched_at, submission_id, unnest(rules) AS rule FROM r)
WHERE rule IS NOT NULL
