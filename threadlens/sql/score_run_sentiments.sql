-- Lexicon sentiment rows of the newest run of the community with the most loaded posts.
WITH comm AS (SELECT community AS c FROM raw_submissions GROUP BY 1 ORDER BY count(DISTINCT submission_id) DESC, 1 LIMIT 1),
run AS (SELECT comm.c, (SELECT max(run_id) FROM raw_submissions WHERE community = comm.c) AS r FROM comm),
texts AS (
    SELECT reddit_obj_type, reddit_obj_id, max(text) AS text FROM (
        SELECT 'submission' AS reddit_obj_type, submission_id AS reddit_obj_id, CASE WHEN length(submission_text) >= 4 AND starts_with(submission_text, '[''') AND ends_with(submission_text, ''']') THEN replace(substr(submission_text, 3, length(submission_text) - 4), '\''', '''')
                WHEN length(submission_text) >= 4 AND starts_with(submission_text, '["') AND ends_with(submission_text, '"]') THEN substr(submission_text, 3, length(submission_text) - 4)
                ELSE submission_text END AS text
        FROM raw_submissions, run WHERE community = run.c AND run_id = run.r
        UNION ALL
        SELECT 'comment', comment_id, CASE WHEN length(comment_text) >= 4 AND starts_with(comment_text, '[''') AND ends_with(comment_text, ''']') THEN replace(substr(comment_text, 3, length(comment_text) - 4), '\''', '''')
                WHEN length(comment_text) >= 4 AND starts_with(comment_text, '["') AND ends_with(comment_text, '"]') THEN substr(comment_text, 3, length(comment_text) - 4)
                ELSE comment_text END
        FROM raw_comments, run WHERE community = run.c AND run_id = run.r
    ) GROUP BY 1, 2
),
tk AS (
    SELECT reddit_obj_type, reddit_obj_id, regexp_extract_all(lower(replace(coalesce(text, ''), ',', '')), '\p{L}+(?:''\p{L}+)?') AS toks FROM texts
),
e AS (SELECT reddit_obj_type, reddit_obj_id, toks, generate_subscripts(toks, 1) AS pos, unnest(toks) AS tok FROM tk),
ph AS (
    SELECT e.reddit_obj_type, e.reddit_obj_id, e.pos, e.tok, lp.weight AS w,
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
    SELECT reddit_obj_type, reddit_obj_id, CAST(pos AS INTEGER) AS position,
           CASE WHEN nw IS NOT NULL THEN neg_tok WHEN iw IS NOT NULL THEN prev1 ELSE tok END AS head,
           tok AS polar_word,
           CAST(greatest(least(CAST(w AS BIGINT) * coalesce(iw, 100), 10000), -10000) * coalesce(nw, 100) AS BIGINT) AS polarity
    FROM ph3
),
scores AS (
    SELECT t.reddit_obj_type, t.reddit_obj_id,
           CASE WHEN count(v.polarity) > 0 THEN CAST(sum(v.polarity) AS DOUBLE) / (count(v.polarity) * 1e6) ELSE 0.0 END AS sentiment_score,
           CASE WHEN coalesce(sum(v.polarity), 0) > 0 THEN 'Positive' WHEN coalesce(sum(v.polarity), 0) = 0 THEN 'Neutral' ELSE 'Negative' END AS sentiment_label,
           coalesce(string_agg(DISTINCT v.head, ', ' ORDER BY v.head) FILTER (WHERE v.polarity > 0), '') AS positive_words,
           coalesce(string_agg(DISTINCT v.head, ', ' ORDER BY v.head) FILTER (WHERE v.polarity < 0), '') AS negative_words
    FROM texts t LEFT JOIN v ON v.reddit_obj_type = t.reddit_obj_type AND v.reddit_obj_id = t.reddit_obj_id
    GROUP BY t.reddit_obj_type, t.reddit_obj_id
)
SELECT reddit_obj_id, reddit_obj_type, sentiment_score, sentiment_label, positive_words, negative_words FROM scores
