-- Per loaded run: distinct posts, comments and sentiment objects, unscored and orphan objects.
WITH runs AS (
    SELECT community, run_id FROM raw_submissions UNION SELECT community, run_id FROM raw_comments
    UNION SELECT community, run_id FROM raw_sentiments
),
p AS (SELECT DISTINCT community, run_id, submission_id AS id FROM raw_submissions),
c AS (SELECT DISTINCT community, run_id, comment_id AS id FROM raw_comments),
s AS (SELECT DISTINCT community, run_id, reddit_obj_type AS t, reddit_obj_id AS id FROM raw_sentiments)
SELECT r.community, r.run_id,
    CAST((SELECT count(*) FROM p WHERE p.community = r.community AND p.run_id = r.run_id) AS BIGINT) AS n_posts,
    CAST((SELECT count(*) FROM c WHERE c.community = r.community AND c.run_id = r.run_id) AS BIGINT) AS n_comments,
    CAST((SELECT count(*) FROM s WHERE s.community = r.community AND s.run_id = r.run_id) AS BIGINT) AS n_sentiments,
    CAST((SELECT count(*) FROM p WHERE p.community = r.community AND p.run_id = r.run_id
          AND NOT EXISTS (SELECT 1 FROM s WHERE s.community = p.community AND s.run_id = p.run_id AND s.t = 'submission' AND s.id = p.id)) AS BIGINT) AS unscored_posts,
    CAST((SELECT count(*) FROM c WHERE c.community = r.community AND c.run_id = r.run_id
          AND NOT EXISTS (SELECT 1 FROM s WHERE s.community = c.community AND s.run_id = c.run_id AND s.t = 'comment' AND s.id = c.id)) AS BIGINT) AS unscored_comments,
    CAST((SELECT count(*) FROM s WHERE s.community = r.community AND s.run_id = r.run_id
          AND NOT EXISTS (SELECT 1 FROM p WHERE s.t = 'submission' AND p.community = s.community AND p.run_id = s.run_id AND p.id = s.id)
          AND NOT EXISTS (SELECT 1 FROM c WHERE s.t = 'comment' AND c.community = s.community AND c.run_id = s.run_id AND c.id = s.id)) AS BIGINT) AS orphan_sentiments
FROM runs r
