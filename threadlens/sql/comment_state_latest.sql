-- Current state per comment: latest fetch by fetched_at, ups, body; number of distinct fetch times.
WITH s AS (
    SELECT * FROM comment_feed
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC NULLS LAST, ups DESC NULLS LAST, body DESC NULLS LAST, submission_id DESC NULLS LAST, parent_comment_id DESC NULLS LAST, author DESC NULLS LAST, downs DESC NULLS LAST, created_utc DESC NULLS LAST) = 1
), n AS (
    SELECT id, count(DISTINCT fetched_at) AS n_fetches FROM comment_feed GROUP BY id
)
SELECT s.id, submission_id, parent_comment_id, author.name AS author_name, body, ups, downs,
       to_timestamp(created_utc) AS created_time, fetched_at, CAST(n.n_fetches AS BIGINT) AS n_fetches
FROM s JOIN n ON s.id = n.id
