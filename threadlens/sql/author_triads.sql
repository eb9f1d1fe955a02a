-- Partners and triads of every author in the graph of answers, by trying all threes.
WITH c AS (SELECT * FROM comment_feed QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC NULLS LAST, ups DESC NULLS LAST, submission_id DESC NULLS LAST, parent_comment_id DESC NULLS LAST, author DESC NULLS LAST, body DESC NULLS LAST, downs DESC NULLS LAST, created_utc DESC NULLS LAST) = 1),
p AS (SELECT * FROM post_feed QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC NULLS LAST, ups DESC NULLS LAST, subreddit DESC NULLS LAST, author DESC NULLS LAST, title DESC NULLS LAST, selftext DESC NULLS LAST, downs DESC NULLS LAST, created_utc DESC NULLS LAST, url DESC NULLS LAST, num_comments DESC NULLS LAST) = 1),
texts AS (
    SELECT id, author.name AS author, FALSE AS is_top FROM c
    UNION ALL
    SELECT id, author.name, TRUE FROM p
),
pairs AS (
    SELECT DISTINCT least(c.author.name, t.author) AS a, greatest(c.author.name, t.author) AS b
    FROM c JOIN texts t ON t.id = coalesce(c.parent_comment_id, c.submission_id) AND t.is_top = (c.parent_comment_id IS NULL)
    WHERE c.author.name <> t.author
),
triads AS (
    SELECT ab.a AS x, ab.b AS y, bc.b AS z
    FROM pairs ab JOIN pairs bc ON bc.a = ab.b JOIN pairs ac ON ac.a = ab.a AND ac.b = bc.b
),
partners AS (SELECT author, count(*) AS n FROM (SELECT a AS author FROM pairs UNION ALL SELECT b FROM pairs) GROUP BY author),
members AS (
    SELECT author, count(*) AS n
    FROM (SELECT x AS author FROM triads UNION ALL SELECT y FROM triads UNION ALL SELECT z FROM triads)
    GROUP BY author
)
SELECT partners.author, partners.n AS n_partners, coalesce(members.n, 0) AS n_triads,
       CASE WHEN partners.n > 1 THEN 2 * coalesce(members.n, 0) / (partners.n * (partners.n - 1)) END AS closure
FROM partners LEFT JOIN members ON members.author = partners.author
