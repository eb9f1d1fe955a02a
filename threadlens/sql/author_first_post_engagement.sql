-- Per author: posts, the first post's upvotes and comments, and the averages over later posts.
WITH fe AS (WITH s AS (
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
FROM (SELECT * FROM raw_comments QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY run_id DESC) = 1)

), n AS (
    SELECT submission_id, count(*) AS num_comments FROM c GROUP BY submission_id
)
SELECT s.post_id, s.submission_id, s.submission_author, s.submission_title,
       s.submission_upvotes, s.submission_downvotes,
       CAST(coalesce(n.num_comments, 0) AS BIGINT) AS num_comments,
       CAST(s.submission_upvotes AS DOUBLE) / nullif(coalesce(n.num_comments, 0), 0) AS upvote_comment_ratio,
       s.submission_created_time
FROM s LEFT JOIN n ON s.submission_id = n.submission_id),
a AS (
    SELECT submission_author, count(*) AS n_posts,
           arg_min(submission_id, (submission_created_time, submission_id)) AS first_submission_id,
           arg_min(submission_upvotes, (submission_created_time, submission_id)) AS first_upvotes,
           arg_min(num_comments, (submission_created_time, submission_id)) AS first_num_comments,
           sum(submission_upvotes) AS upvotes, sum(num_comments) AS comments
    FROM fe WHERE submission_author IS NOT NULL GROUP BY submission_author
)
SELECT submission_author, CAST(n_posts AS BIGINT) AS n_posts, first_submission_id, first_upvotes, first_num_comments,
       CAST(upvotes - first_upvotes AS DOUBLE) / nullif(n_posts - 1, 0) AS later_avg_upvotes,
       CAST(comments - first_num_comments AS DOUBLE) / nullif(n_posts - 1, 0) AS later_avg_num_comments
FROM a
