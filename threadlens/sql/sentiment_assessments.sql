-- Every sentiment-bearing phrase of every comment's latest body.
WITH c AS (SELECT * FROM comment_feed QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC NULLS LAST, ups DESC NULLS LAST, submission_id DESC NULLS LAST, parent_comment_id DESC NULLS LAST, author DESC NULLS LAST, body DESC NULLS LAST, downs DESC NULLS LAST, created_utc DESC NULLS LAST) = 1),
texts AS (SELECT id AS comment_id, body AS text FROM c),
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
)
SELECT comment_id, position, head, polar_word, polarity FROM v
