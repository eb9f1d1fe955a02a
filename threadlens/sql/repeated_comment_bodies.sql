-- Comment texts posted at least three times by at least two accounts.
WITH c AS (
    SELECT * FROM comment_feed
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC NULLS LAST, ups DESC NULLS LAST, body DESC NULLS LAST, submission_id DESC NULLS LAST, parent_comment_id DESC NULLS LAST, author DESC NULLS LAST, downs DESC NULLS LAST, created_utc DESC NULLS LAST) = 1
),
n AS (SELECT trim(regexp_replace(lower(body), '[\t\n\x0B\f\r ]+', ' ', 'g')) AS normalized_body, author.name AS author FROM c)
SELECT normalized_body, CAST(count(*) AS BIGINT) AS n_comments, CAST(count(DISTINCT author) AS BIGINT) AS n_authors
FROM n
WHERE normalized_body IS NOT NULL AND normalized_body NOT IN ('', '[deleted]', '[removed]')
GROUP BY normalized_body
HAVING count(*) >= 3 AND count(DISTINCT author) >= 2
