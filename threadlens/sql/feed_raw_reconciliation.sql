-- Stored run posts against the feed fetches landed before the end of the run day.
WITH stored AS (
    SELECT community, run_id, submission_id, max(submission_upvotes) AS raw_upvotes
    FROM raw_submissions GROUP BY ALL
),
seen AS (SELECT DISTINCT id FROM post_feed),
m AS (
    SELECT s.community, s.run_id, s.submission_id, s.raw_upvotes,
           count(f.id) AS feed_rows, max(f.ups) AS feed_max_ups
    FROM stored s LEFT JOIN post_feed f
      ON f.id = s.submission_id AND f.fetched_at < CAST(strptime(s.run_id, '%Y%m%d') AS TIMESTAMPTZ) + INTERVAL 1 DAY
    GROUP BY ALL
)
SELECT m.community, m.run_id, m.submission_id,
       CASE WHEN seen.id IS NULL THEN 'missing_in_feed' WHEN m.feed_rows = 0 THEN 'not_yet_fetched' ELSE 'ok' END AS status,
       CAST(m.feed_rows AS BIGINT) AS feed_rows, m.raw_upvotes, m.feed_max_ups
FROM m LEFT JOIN seen ON seen.id = m.submission_id
