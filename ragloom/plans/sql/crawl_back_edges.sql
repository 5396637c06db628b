WITH RECURSIVE e AS (SELECT DISTINCT category, pos, member, ns FROM category_edges),
lv(category, depth) AS (
    SELECT 'Category:Pantry staples', 0
    UNION
    SELECT e.member, lv.depth + 1
    FROM lv JOIN e ON e.category = lv.category
    WHERE e.ns = 14 AND lv.depth < (SELECT count(*) + 1 FROM e)
),
d AS (SELECT category, min(depth) AS depth FROM lv GROUP BY category)
SELECT DISTINCT e.category, e.member, CAST(dc.depth AS INTEGER) AS category_depth,
       CAST(dm.depth AS INTEGER) AS member_depth
FROM e JOIN d AS dc ON dc.category = e.category JOIN d AS dm ON dm.category = e.member
WHERE e.ns = 14 AND dm.depth <= dc.depth
