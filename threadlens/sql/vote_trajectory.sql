-- Upvotes at the first and last fetch of each post (ties on fetch time: greatest ups).
WITH f AS (SELECT id, fetched_at, max(ups) AS ups FROM post_feed GROUP BY id, fetched_at),
a AS (
    SELECT id, count(*) AS n_fetches, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
           arg_min(ups, fetched_at) AS first_ups, arg_max(ups, fetched_at) AS last_ups
    FROM f GROUP BY id
)
SELECT id, CAST(n_fetches AS BIGINT) AS n_fetches, first_fetched_at, last_fetched_at, first_ups, last_ups,
       last_ups - first_ups AS ups_gain,
       (epoch_us(last_fetched_at) - epoch_us(first_fetched_at)) / 3600000000.0 AS hours_observed
FROM a
