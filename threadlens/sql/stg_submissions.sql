-- Staged posts: surrogate key over id and UTC creation text, cleaned body, cast types.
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
