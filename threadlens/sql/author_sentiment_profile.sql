-- Per commenter: comments, scored comments, mean score and positive share.
WITH fc AS (WITH c AS (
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
FROM c LEFT JOIN t ON c.comment_id = t.reddit_obj_id)
SELECT comment_author, CAST(count(*) AS BIGINT) AS n_comments, CAST(count(sentiment_score) AS BIGINT) AS n_scored,
       CAST(sum(sentiment_score) AS DOUBLE) / nullif(count(sentiment_score), 0) AS avg_score,
       count(*) FILTER (WHERE sentiment_label = 'Positive') / nullif(count(sentiment_score), 0) AS positive_share
FROM fc WHERE comment_author IS NOT NULL AND comment_author <> ''
GROUP BY comment_author
