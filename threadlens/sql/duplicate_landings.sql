-- Verbatim duplicate rows per feed and UTC landing day.
SELECT 'post_feed' AS feed, CAST(fetched_at AS DATE) AS day, CAST(sum(n) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_distinct,
       CAST(sum(n) - count(*) AS BIGINT) AS n_duplicates
FROM (SELECT id, subreddit, author, title, selftext, ups, downs, created_utc, url, num_comments, fetched_at, count(*) AS n FROM post_feed GROUP BY id, subreddit, author, title, selftext, ups, downs, created_utc, url, num_comments, fetched_at)
GROUP BY CAST(fetched_at AS DATE)
UNION ALL
SELECT 'comment_feed' AS feed, CAST(fetched_at AS DATE) AS day, CAST(sum(n) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_distinct,
       CAST(sum(n) - count(*) AS BIGINT) AS n_duplicates
FROM (SELECT id, submission_id, parent_comment_id, author, body, ups, downs, created_utc, fetched_at, count(*) AS n FROM comment_feed GROUP BY id, submission_id, parent_comment_id, author, body, ups, downs, created_utc, fetched_at)
GROUP BY CAST(fetched_at AS DATE)
