-- Depth and top-level ancestor of every comment, by walking parent links one step at a time.
WITH RECURSIVE c AS (SELECT * FROM comment_feed QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC NULLS LAST, ups DESC NULLS LAST, submission_id DESC NULLS LAST, parent_comment_id DESC NULLS LAST, author DESC NULLS LAST, body DESC NULLS LAST, downs DESC NULLS LAST, created_utc DESC NULLS LAST) = 1),
walk(id, node, steps) AS (
    SELECT id, id, 1 FROM c
    UNION ALL
    SELECT w.id, p.id, w.steps + 1
    FROM walk w JOIN c cn ON cn.id = w.node JOIN c p ON p.id = cn.parent_comment_id
    WHERE w.steps <= (SELECT count(*) FROM c)
),
ends AS (
    SELECT w.id, min(w.steps) AS depth, arg_min(w.node, w.steps) AS root
    FROM walk w JOIN c ON c.id = w.node WHERE c.parent_comment_id IS NULL GROUP BY w.id
)
SELECT c.id AS comment_id, c.submission_id, CAST(ends.depth AS INTEGER) AS depth, ends.root AS root_comment_id
FROM c LEFT JOIN ends ON ends.id = c.id
