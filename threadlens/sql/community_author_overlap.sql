-- Authors shared by each pair of communities and their Jaccard index.
WITH p AS (SELECT * FROM post_feed QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC NULLS LAST, ups DESC NULLS LAST, subreddit DESC NULLS LAST, author DESC NULLS LAST, title DESC NULLS LAST, selftext DESC NULLS LAST, downs DESC NULLS LAST, created_utc DESC NULLS LAST, url DESC NULLS LAST, num_comments DESC NULLS LAST) = 1),
c AS (SELECT * FROM comment_feed QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC NULLS LAST, ups DESC NULLS LAST, submission_id DESC NULLS LAST, parent_comment_id DESC NULLS LAST, author DESC NULLS LAST, body DESC NULLS LAST, downs DESC NULLS LAST, created_utc DESC NULLS LAST) = 1),
ac AS (
    SELECT DISTINCT author, community FROM (
        SELECT author.name AS author, lower(subreddit) AS community FROM p
        UNION ALL
        SELECT c.author.name, lower(p.subreddit) FROM c JOIN p ON c.submission_id = p.id
    ) WHERE author IS NOT NULL
),
sizes AS (SELECT community, count(*) AS n FROM ac GROUP BY community),
shared AS (
    SELECT a.community AS community_a, b.community AS community_b, count(*) AS shared_authors
    FROM ac a JOIN ac b ON a.author = b.author AND a.community < b.community
    GROUP BY ALL
)
SELECT community_a, community_b, CAST(shared_authors AS BIGINT) AS shared_authors,
       shared_authors / (sa.n + sb.n - shared_authors) AS jaccard
FROM shared JOIN sizes sa ON sa.community = community_a JOIN sizes sb ON sb.community = community_b
