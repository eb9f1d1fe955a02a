-- Staged comments: surrogate key over id and UTC creation text, cleaned body, cast types.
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
