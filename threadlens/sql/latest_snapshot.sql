-- Each post's raw row from the newest run that saw it.
SELECT community, run_id, submission_id, submission_author, submission_title, submission_text,
       submission_upvotes, submission_downvotes, submission_created_time, submission_url
FROM raw_submissions
QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY run_id DESC) = 1
