-- Monthly cohorts of new authors and how many are active in each later month.
WITH p AS (SELECT * FROM post_feed QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC NULLS LAST, ups DESC NULLS LAST, subreddit DESC NULLS LAST, author DESC NULLS LAST, title DESC NULLS LAST, selftext DESC NULLS LAST, downs DESC NULLS LAST, created_utc DESC NULLS LAST, url DESC NULLS LAST, num_comments DESC NULLS LAST) = 1),
c AS (SELECT * FROM comment_feed QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC NULLS LAST, ups DESC NULLS LAST, submission_id DESC NULLS LAST, parent_comment_id DESC NULLS LAST, author DESC NULLS LAST, body DESC NULLS LAST, downs DESC NULLS LAST, created_utc DESC NULLS LAST) = 1),
active AS (
    SELECT DISTINCT author, CAST(date_trunc('month', to_timestamp(created_utc)) AS DATE) AS month FROM (
        SELECT author.name AS author, created_utc FROM p UNION ALL SELECT author.name, created_utc FROM c
    ) WHERE author IS NOT NULL
),
cohorts AS (SELECT author, min(month) AS cohort_month FROM active GROUP BY author),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month),
last AS (SELECT max(month) AS m FROM active),
grid AS (
    SELECT cohort_month, cohort_size, unnest(generate_series(0, CAST(date_diff('month', cohort_month, last.m) AS BIGINT))) AS months_after
    FROM sizes, last
),
act AS (
    SELECT cohort_month, date_diff('month', cohort_month, month) AS months_after, count(*) AS active_authors
    FROM active JOIN cohorts USING (author) GROUP BY ALL
)
SELECT g.cohort_month, CAST(g.months_after AS INTEGER) AS months_after, CAST(g.cohort_size AS BIGINT) AS cohort_size,
       CAST(coalesce(a.active_authors, 0) AS BIGINT) AS active_authors,
       coalesce(a.active_authors, 0) / g.cohort_size AS retention
FROM grid g LEFT JOIN act a ON a.cohort_month = g.cohort_month AND a.months_after = g.months_after
