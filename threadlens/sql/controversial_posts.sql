-- Posts with at least five labeled comments, at least 30% Positive and 30% Negative.
WITH fs AS (WITH s AS (
SELECT
    md5(coalesce(submission_id, '_dbt_utils_surrogate_key_null_') || '-' || coalesce(
        strftime(submission_created_time, '%Y-%m-%d %H:%M:%S')
        || CASE WHEN epoch_us(submission_created_time) % 1000000 <> 0
                THEN '.' || lpad(CAST(((epoch_us(submission_created_time) % 1000000) + 1000000) % 1000000 AS VARCHAR), 6, '0')
                ELSE '' END
        || '+00', '_dbt_utils_surrogate_key_null_')) AS post_id,
    submission_id,
    submission_author,
    submission_title,
    translate(submission_text, '[]''', '') AS submission_text,
    CAST(submission_upvotes AS BIGINT) AS submission_upvotes,
    CAST(submission_downvotes AS BIGINT) AS submission_downvotes,
    submission_created_time,
    submission_url
FROM (SELECT * FROM raw_submissions QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY run_id DESC) = 1)

), t AS (
SELECT
    md5(coalesce(reddit_obj_id, '_dbt_utils_surrogate_key_null_') || '-'
        || coalesce(CAST(CAST(sentiment_score AS DECIMAL(38, 9)) AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS sentiment_id,
    reddit_obj_id,
    reddit_obj_type,
    CAST(sentiment_score AS DECIMAL(38, 9)) AS sentiment_score,
    sentiment_label,
    translate(positive_words, '[]''', '') AS positive_words,
    translate(negative_words, '[]''', '') AS negative_words
FROM (SELECT * FROM raw_sentiments WHERE reddit_obj_type = 'submission' QUALIFY row_number() OVER (PARTITION BY reddit_obj_id ORDER BY run_id DESC) = 1)

)
SELECT s.post_id, s.submission_id, s.submission_author, s.submission_title, s.submission_text,
       t.sentiment_score, t.sentiment_label, t.positive_words, t.negative_words,
       s.submission_upvotes, s.submission_downvotes, s.submission_created_time, s.submission_url
FROM s LEFT JOIN t ON s.submission_id = t.reddit_obj_id),
fc AS (WITH c AS (
SELECT
    md5(coalesce(comment_id, '_dbt_utils_surrogate_key_null_') || '-' || coalesce(
        strftime(comment_created_time, '%Y-%m-%d %H:%M:%S')
        || CASE WHEN epoch_us(comment_created_time) % 1000000 <> 0
                THEN '.' || lpad(CAST(((epoch_us(comment_created_time) % 1000000) + 1000000) % 1000000 AS VARCHAR), 6, '0')
                ELSE '' END
        || '+00', '_dbt_utils_surrogate_key_null_')) AS reply_id,
    submission_id,
    comment_id,
    comment_author,
    translate(comment_text, '[]''', '') AS comment_text,
    CAST(comment_upvotes AS BIGINT) AS comment_upvotes,
    CAST(comment_downvotes AS BIGINT) AS comment_downvotes,
    comment_created_time,
    comment_url
FROM (SELECT * FROM raw_comments QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY run_id DESC) = 1)

), t AS (
SELECT
    md5(coalesce(reddit_obj_id, '_dbt_utils_surrogate_key_null_') || '-'
        || coalesce(CAST(CAST(sentiment_score AS DECIMAL(38, 9)) AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS sentiment_id,
    reddit_obj_id,
    reddit_obj_type,
    CAST(sentiment_score AS DECIMAL(38, 9)) AS sentiment_score,
    sentiment_label,
    translate(positive_words, '[]''', '') AS positive_words,
    translate(negative_words, '[]''', '') AS negative_words
FROM (SELECT * FROM raw_sentiments WHERE reddit_obj_type = 'comment' QUALIFY row_number() OVER (PARTITION BY reddit_obj_id ORDER BY run_id DESC) = 1)

)
SELECT c.reply_id, c.comment_id, c.submission_id, c.comment_author, c.comment_text,
       t.sentiment_score, t.sentiment_label, t.positive_words, t.negative_words,
       c.comment_upvotes, c.comment_downvotes, c.comment_created_time, c.comment_url
FROM c LEFT JOIN t ON c.comment_id = t.reddit_obj_id),
c AS (
    SELECT submission_id, count(sentiment_label) AS n_labeled,
           count(*) FILTER (WHERE sentiment_label = 'Positive') / count(sentiment_label) AS positive_share,
           count(*) FILTER (WHERE sentiment_label = 'Negative') / count(sentiment_label) AS negative_share
    FROM fc GROUP BY 1 HAVING count(sentiment_label) > 0
)
SELECT c.submission_id, fs.submission_title, CAST(c.n_labeled AS BIGINT) AS n_labeled, c.positive_share, c.negative_share
FROM c JOIN fs ON fs.submission_id = c.submission_id
WHERE c.n_labeled >= 5 AND c.positive_share >= 0.3 AND c.negative_share >= 0.3
