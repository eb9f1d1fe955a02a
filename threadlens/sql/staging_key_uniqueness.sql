-- Uniqueness profile of the three staging keys: rows, keys, repeated and conflicting keys.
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
SELECT 'stg_submissions' AS model, 'post_id' AS column_name,
       CAST(coalesce(sum(rows), 0) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE post_id IS NOT NULL) AS BIGINT) AS n_keys,
       CAST(count(*) FILTER (WHERE post_id IS NOT NULL AND rows > 1) AS BIGINT) AS repeated_keys,
       CAST(count(*) FILTER (WHERE post_id IS NOT NULL AND variants > 1) AS BIGINT) AS conflicting_keys
FROM (SELECT post_id, sum(n) AS rows, count(*) AS variants
      FROM (SELECT post_id, submission_id, submission_author, submission_title, submission_text, submission_upvotes, submission_downvotes, submission_created_time, submission_url, count(*) AS n FROM s GROUP BY ALL) GROUP BY post_id)
UNION ALL
SELECT 'stg_comments' AS model, 'reply_id' AS column_name,
       CAST(coalesce(sum(rows), 0) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE reply_id IS NOT NULL) AS BIGINT) AS n_keys,
       CAST(count(*) FILTER (WHERE reply_id IS NOT NULL AND rows > 1) AS BIGINT) AS repeated_keys,
       CAST(count(*) FILTER (WHERE reply_id IS NOT NULL AND variants > 1) AS BIGINT) AS conflicting_keys
FROM (SELECT reply_id, sum(n) AS rows, count(*) AS variants
      FROM (SELECT reply_id, submission_id, comment_id, comment_author, comment_text, comment_upvotes, comment_downvotes, comment_created_time, comment_url, count(*) AS n FROM c GROUP BY ALL) GROUP BY reply_id)
UNION ALL
SELECT 'stg_sentiments' AS model, 'sentiment_id' AS column_name,
       CAST(coalesce(sum(rows), 0) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE sentiment_id IS NOT NULL) AS BIGINT) AS n_keys,
       CAST(count(*) FILTER (WHERE sentiment_id IS NOT NULL AND rows > 1) AS BIGINT) AS repeated_keys,
       CAST(count(*) FILTER (WHERE sentiment_id IS NOT NULL AND variants > 1) AS BIGINT) AS conflicting_keys
FROM (SELECT sentiment_id, sum(n) AS rows, count(*) AS variants
      FROM (SELECT sentiment_id, reddit_obj_id, reddit_obj_type, sentiment_score, sentiment_label, positive_words, negative_words, count(*) AS n FROM t GROUP BY ALL) GROUP BY sentiment_id)
