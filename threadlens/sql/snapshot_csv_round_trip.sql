-- Raw post rows as they read back from CSV: '' authors become NULL, NULL title and text become ''.
SELECT community, run_id, submission_id, nullif(submission_author, '') AS submission_author,
       coalesce(submission_title, '') AS submission_title, coalesce(submission_text, '') AS submission_text,
       submission_upvotes, submission_downvotes, submission_created_time, submission_url
FROM raw_submissions
