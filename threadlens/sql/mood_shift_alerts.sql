-- Daily lexicon mood per community against the days with comments in the 28 days before.
WITH c AS (SELECT * FROM comment_feed QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC NULLS LAST, ups DESC NULLS LAST, submission_id DESC NULLS LAST, parent_comment_id DESC NULLS LAST, author DESC NULLS LAST, body DESC NULLS LAST, downs DESC NULLS LAST, created_utc DESC NULLS LAST) = 1),
texts AS (SELECT id AS comment_id, body AS text FROM c),
p AS (SELECT * FROM post_feed QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC NULLS LAST, ups DESC NULLS LAST, subreddit DESC NULLS LAST, author DESC NULLS LAST, title DESC NULLS LAST, selftext DESC NULLS LAST, downs DESC NULLS LAST, created_utc DESC NULLS LAST, url DESC NULLS LAST, num_comments DESC NULLS LAST) = 1),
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
d AS (
    SELECT lower(p.subreddit) AS community, CAST(to_timestamp(c.created_utc) AS DATE) AS day,
           CAST(count(*) AS BIGINT) AS n_comments, avg(s.sentiment_score) AS avg_score
    FROM c JOIN scores s ON s.comment_id = c.id JOIN p ON p.id = c.submission_id
    GROUP BY ALL
),
b AS (
    SELECT d.community, d.day, d.n_comments, d.avg_score, CAST(count(o.day) AS INTEGER) AS baseline_days,
           avg(o.avg_score) AS baseline_score,
           CASE WHEN count(o.day) >= 14 AND max(o.avg_score) - min(o.avg_score) > 1e-12
                THEN (d.avg_score - avg(o.avg_score)) / stddev_samp(o.avg_score) END AS deviation
    FROM d LEFT JOIN d o ON o.community = d.community AND o.day < d.day AND o.day >= d.day - 28
    GROUP BY d.community, d.day, d.n_comments, d.avg_score
)
SELECT *, coalesce(abs(deviation) >= 3, false) AS alert FROM b
