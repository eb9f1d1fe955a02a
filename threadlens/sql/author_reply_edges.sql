-- Distinct replies per (replier, replied_to) author pair.
WITH c AS (SELECT * FROM comment_feed QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC NULLS LAST, ups DESC NULLS LAST, submission_id DESC NULLS LAST, parent_comment_id DESC NULLS LAST, author DESC NULLS LAST, body DESC NULLS LAST, downs DESC NULLS LAST, created_utc DESC NULLS LAST) = 1)
SELECT r.author.name AS replier, p.author.name AS replied_to, CAST(count(*) AS BIGINT) AS n_replies
FROM c r JOIN c p ON r.parent_comment_id = p.id
WHERE r.author.name IS NOT NULL AND p.author.name IS NOT NULL
GROUP BY ALL
