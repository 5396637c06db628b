WITH RECURSIVE e AS (SELECT DISTINCT category, pos, member, ns FROM category_edges),
lv(category, depth) AS (
    SELECT 'Category:Pantry staples', 0
    UNION
    SELECT e.member, lv.depth + 1
    FROM lv JOIN e ON e.category = lv.category
    WHERE e.ns = 14 AND lv.depth < (SELECT count(*) + 1 FROM e)
),
d AS (SELECT category, min(depth) AS depth FROM lv GROUP BY category)
SELECT d.category, CAST(d.depth AS INTEGER) AS depth,
       count(e.pos) FILTER (WHERE e.ns <> 14) AS n_pages,
       count(e.pos) FILTER (WHERE e.ns = 14) AS n_subcats
FROM d LEFT JOIN e ON e.category = d.category
GROUP BY d.category, d.depth
