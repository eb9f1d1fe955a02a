-- Upstream labels per community and text kind, newest run per object.
WITH s AS (
    SELECT * FROM raw_sentiments
    QUALIFY row_number() OVER (PARTITION BY reddit_obj_type, reddit_obj_id ORDER BY run_id DESC) = 1
)
SELECT community, reddit_obj_type, sentiment_label, CAST(count(*) AS BIGINT) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY community, reddit_obj_type) AS share
FROM s GROUP BY community, reddit_obj_type, sentiment_label
