-- Each author's commenting split into sessions at gaps of more than 1800 seconds.
WITH c AS (SELECT * FROM comment_feed QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC NULLS LAST, ups DESC NULLS LAST, submission_id DESC NULLS LAST, parent_comment_id DESC NULLS LAST, author DESC NULLS LAST, body DESC NULLS LAST, downs DESC NULLS LAST, created_utc DESC NULLS LAST) = 1),
t AS (
    SELECT author.name AS author, created_utc AS t,
           CASE WHEN lag(created_utc) OVER (PARTITION BY author.name ORDER BY created_utc) IS NULL
                  OR created_utc - lag(created_utc) OVER (PARTITION BY author.name ORDER BY created_utc) > 1800
                THEN 1 ELSE 0 END AS starts
    FROM c WHERE author.name IS NOT NULL
),
s AS (SELECT *, sum(starts) OVER (PARTITION BY author ORDER BY t ROWS UNBOUNDED PRECEDING) AS session_no FROM t)
SELECT author, to_timestamp(min(t)) AS session_start, to_timestamp(max(t)) AS session_end, CAST(count(*) AS BIGINT) AS n_comments
FROM s GROUP BY author, session_no
