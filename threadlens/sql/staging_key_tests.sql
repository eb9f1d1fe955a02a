-- Not-null failures of the three staging keys.
WITH s AS (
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
FROM raw_submissions
), c AS (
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
FROM raw_comments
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
FROM raw_sentiments
)
SELECT 'stg_submissions' AS model, 'post_id' AS column_name, CAST(count(*) FILTER (WHERE post_id IS NULL) AS BIGINT) AS failures FROM s
UNION ALL
SELECT 'stg_comments', 'reply_id', CAST(count(*) FILTER (WHERE reply_id IS NULL) AS BIGINT) FROM c
UNION ALL
SELECT 'stg_sentiments', 'sentiment_id', CAST(count(*) FILTER (WHERE sentiment_id IS NULL) AS BIGINT) FROM t
