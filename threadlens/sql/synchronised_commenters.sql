-- Pairs of authors who comment within 60 seconds of each other on at least 3 posts.
WITH c AS (SELECT * FROM comment_feed QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC NULLS LAST, ups DESC NULLS LAST, submission_id DESC NULLS LAST, parent_comment_id DESC NULLS LAST, author DESC NULLS LAST, body DESC NULLS LAST, downs DESC NULLS LAST, created_utc DESC NULLS LAST) = 1),
a AS (SELECT DISTINCT submission_id, author.name AS author, created_utc FROM c WHERE author.name IS NOT NULL),
met AS (
    SELECT x.author AS author_a, y.author AS author_b, count(DISTINCT x.submission_id) AS n_meetings
    FROM a x JOIN a y ON x.submission_id = y.submission_id AND x.author < y.author AND abs(x.created_utc - y.created_utc) <= 60
    GROUP BY ALL HAVING count(DISTINCT x.submission_id) >= 3
),
posts AS (SELECT DISTINCT author, submission_id FROM a)
SELECT author_a, author_b, n_meetings, count(*) AS n_shared_posts, n_meetings / count(*) AS meeting_share
FROM met JOIN posts x ON x.author = author_a JOIN posts y ON y.author = author_b AND y.submission_id = x.submission_id
GROUP BY author_a, author_b, n_meetings
