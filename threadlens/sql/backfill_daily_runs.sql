-- Every past daily run replayed on its own: its newest posts, their top-level comments and the scores of both.
WITH bounds AS (SELECT min(fetched_at) AS a, max(fetched_at) AS b FROM post_feed),
t AS (
    SELECT unnest(generate_series(date_trunc('day', a), b + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS t, a, b FROM bounds
),
runs AS (SELECT t FROM t WHERE t >= a AND t < b + INTERVAL 1 DAY),
pv AS (
    SELECT r.t, lower(p.subreddit) AS community, p.* FROM runs r JOIN post_feed p ON p.fetched_at <= r.t
    QUALIFY row_number() OVER (PARTITION BY r.t, lower(p.subreddit), p.id ORDER BY p.fetched_at DESC NULLS LAST, ups DESC NULLS LAST, subreddit DESC NULLS LAST, author DESC NULLS LAST, title DESC NULLS LAST, selftext DESC NULLS LAST, downs DESC NULLS LAST, created_utc DESC NULLS LAST, url DESC NULLS LAST, num_comments DESC NULLS LAST) = 1
),
newest AS (
    SELECT * FROM pv QUALIFY row_number() OVER (PARTITION BY t, community ORDER BY created_utc DESC, id) <= 100
),
sel AS (SELECT * FROM newest WHERE (epoch(t) - created_utc) / 86400.0 <= 15),
cv AS (
    SELECT r.t, c.* FROM runs r JOIN comment_feed c ON c.fetched_at <= r.t
    QUALIFY row_number() OVER (PARTITION BY r.t, c.id ORDER BY c.fetched_at DESC NULLS LAST, ups DESC NULLS LAST, submission_id DESC NULLS LAST, parent_comment_id DESC NULLS LAST, author DESC NULLS LAST, body DESC NULLS LAST, downs DESC NULLS LAST, created_utc DESC NULLS LAST) = 1
),
rc AS (
    SELECT s.community, s.t, s.id AS post, cv.body FROM sel s JOIN cv ON cv.t = s.t AND cv.submission_id = s.id
    WHERE cv.parent_comment_id IS NULL
),
texts AS (SELECT md5(text) AS comment_id, text FROM (SELECT DISTINCT coalesce(selftext, '') AS text FROM sel UNION SELECT DISTINCT coalesce(body, '') FROM rc)),
tk AS (
    SELECT comment_id, regexp_extract_all(lower(replace(coalesce(text, ''), ',', '')), '\p{L}+(?:''\p{L}+)?') AS toks FROM texts
),
e AS (SELECT comment_id, toks, generate_subscripts(toks, 1) AS pos, unnest(toks) AS tok FROM tk),
ph AS (
    SELECT e.comment_id, e.pos, e.tok, lp.weight AS w,
           CASE WHEN e.pos > 1 THEN e.toks[e.pos - 1] END AS prev1,
           CASE WHEN e.pos > 2 THEN e.toks[e.pos - 2] END AS prev2
    FROM e JOIN sentiment_lexicon lp ON lp.word = e.tok AND lp.kind = 'polar'
),
ph2 AS (
    SELECT ph.*, li.weight AS iw, CASE WHEN li.weight IS NOT NULL THEN ph.prev2 ELSE ph.prev1 END AS neg_tok
    FROM ph LEFT JOIN sentiment_lexicon li ON li.word = ph.prev1 AND li.kind = 'intensifier'
),
ph3 AS (
    SELECT ph2.*, ln.weight AS nw
    FROM ph2 LEFT JOIN sentiment_lexicon ln ON ln.word = ph2.neg_tok AND ln.kind = 'negator'
),
v AS (
    SELECT comment_id, CAST(pos AS INTEGER) AS position,
           CASE WHEN nw IS NOT NULL THEN neg_tok WHEN iw IS NOT NULL THEN prev1 ELSE tok END AS head,
           tok AS polar_word,
           CAST(greatest(least(CAST(w AS BIGINT) * coalesce(iw, 100), 10000), -10000) * coalesce(nw, 100) AS BIGINT) AS polarity
    FROM ph3
),
scores AS (
    SELECT t.comment_id,
           CASE WHEN count(v.polarity) > 0 THEN CAST(sum(v.polarity) AS DOUBLE) / (count(v.polarity) * 1e6) ELSE 0.0 END AS sentiment_score,
           CASE WHEN coalesce(sum(v.polarity), 0) > 0 THEN 'Positive' WHEN coalesce(sum(v.polarity), 0) = 0 THEN 'Neutral' ELSE 'Negative' END AS sentiment_label,
           coalesce(string_agg(DISTINCT v.head, ', ' ORDER BY v.head) FILTER (WHERE v.polarity > 0), '') AS positive_words,
           coalesce(string_agg(DISTINCT v.head, ', ' ORDER BY v.head) FILTER (WHERE v.polarity < 0), '') AS negative_words
    FROM texts t LEFT JOIN v ON v.comment_id = t.comment_id
    GROUP BY t.comment_id
),
means AS (
    SELECT rc.community, rc.t, rc.post, count(*) AS n, avg(x.sentiment_score) AS avg_comment_score
    FROM rc JOIN scores x ON x.comment_id = md5(coalesce(rc.body, '')) GROUP BY ALL
)
SELECT s.community, strftime(s.t, '%Y%m%d') AS run_id, s.id AS submission_id, s.ups AS submission_upvotes,
       CAST(coalesce(m.n, 0) AS BIGINT) AS num_comments, x.sentiment_score, m.avg_comment_score
FROM sel s JOIN scores x ON x.comment_id = md5(coalesce(s.selftext, ''))
LEFT JOIN means m ON m.community = s.community AND m.t = s.t AND m.post = s.id
