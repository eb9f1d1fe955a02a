-- Authors ranked by number of posts, each post once from its newest run.
WITH p AS (SELECT * FROM raw_submissions QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY run_id DESC) = 1),
n AS (SELECT submission_author, count(*) AS num_posts FROM p WHERE submission_author IS NOT NULL GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY num_posts DESC, submission_author ASC) AS rank FROM n)
SELECT submission_author, CAST(num_posts AS BIGINT) AS num_posts, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 10
