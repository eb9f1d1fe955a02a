-- Posts holding at least 1% of all comment feed rows, with exact counts.
WITH n AS (SELECT submission_id, count(*) AS c FROM comment_feed GROUP BY 1),
t AS (SELECT count(*) AS total FROM comment_feed)
SELECT submission_id, CAST(c AS BIGINT) AS approx_rows, c / total AS share FROM n, t WHERE c >= 0.01 * total
