-- Longest unbroken series of steps between a post's fetches with at least 2 upvotes gained an hour.
WITH f AS (SELECT id, fetched_at, max(ups) AS ups FROM post_feed GROUP BY id, fetched_at),
s AS (
    SELECT id, fetched_at, ups, lag(fetched_at) OVER w AS since, lag(ups) OVER w AS base, row_number() OVER w AS k
    FROM f WINDOW w AS (PARTITION BY id ORDER BY fetched_at)
),
steep AS (
    SELECT *, (ups - base) / ((epoch_us(fetched_at) - epoch_us(since)) / 3600000000.0) AS pace
    FROM s WHERE since IS NOT NULL
      AND (ups - base) / ((epoch_us(fetched_at) - epoch_us(since)) / 3600000000.0) >= 2
),
runs AS (SELECT *, k - row_number() OVER (PARTITION BY id ORDER BY k) AS run FROM steep)
SELECT id AS submission_id, min(since) AS started_at, max(fetched_at) AS ended_at,
       CAST(arg_max(ups, k) - arg_min(base, k) AS BIGINT) AS ups_gain, max(pace) AS peak_rate
FROM runs GROUP BY id, run
