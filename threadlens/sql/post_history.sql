-- Every version of each stored post with the runs between which it held.
WITH r AS (SELECT DISTINCT * FROM raw_submissions),
c AS (
    SELECT *, row_number() OVER w = 1
        OR community IS DISTINCT FROM lag(community) OVER w
        OR submission_author IS DISTINCT FROM lag(submission_author) OVER w
        OR submission_title IS DISTINCT FROM lag(submission_title) OVER w
        OR submission_text IS DISTINCT FROM lag(submission_text) OVER w
        OR submission_upvotes IS DISTINCT FROM lag(submission_upvotes) OVER w
        OR submission_downvotes IS DISTINCT FROM lag(submission_downvotes) OVER w
        OR submission_created_time IS DISTINCT FROM lag(submission_created_time) OVER w
        OR submission_url IS DISTINCT FROM lag(submission_url) OVER w AS starts
    FROM r WINDOW w AS (PARTITION BY submission_id ORDER BY run_id)
)
SELECT submission_id, CAST(row_number() OVER v AS INTEGER) AS version, run_id AS valid_from, lead(run_id) OVER v AS valid_to,
       community, submission_author, submission_title, submission_text, submission_upvotes, submission_downvotes,
       submission_created_time, submission_url
FROM c WHERE starts WINDOW v AS (PARTITION BY submission_id ORDER BY run_id)
