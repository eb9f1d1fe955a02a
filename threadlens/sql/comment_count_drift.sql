-- Reported comment count of each post's latest fetch against distinct landed comment ids.
WITH p AS (
    SELECT id, num_comments FROM post_feed
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, num_comments DESC) = 1
), l AS (
    SELECT submission_id, count(DISTINCT id) AS landed FROM comment_feed GROUP BY submission_id
)
SELECT p.id, p.num_comments AS reported, CAST(coalesce(l.landed, 0) AS BIGINT) AS landed,
       p.num_comments - coalesce(l.landed, 0) AS drift
FROM p LEFT JOIN l ON p.id = l.submission_id
