-- Runs whose rows outnumber their distinct keys in a raw table.
WITH a AS (
    SELECT 'raw_submissions' AS table_name, community, run_id, count(*) AS n_rows, count(DISTINCT submission_id) AS n_keys
    FROM raw_submissions GROUP BY community, run_id
    UNION ALL
    SELECT 'raw_comments', community, run_id, count(*), count(DISTINCT comment_id) FROM raw_comments GROUP BY community, run_id
    UNION ALL
    SELECT 'raw_sentiments', community, run_id, count(*), count(DISTINCT (reddit_obj_type, reddit_obj_id))
    FROM raw_sentiments GROUP BY community, run_id
)
SELECT table_name, community, run_id, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_keys AS BIGINT) AS n_keys,
       CAST(n_rows - n_keys AS BIGINT) AS extra_rows
FROM a WHERE n_rows > n_keys
