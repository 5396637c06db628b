WITH RECURSIVE e AS (SELECT DISTINCT category, pos, member, ns FROM category_edges),
lv(category, depth) AS (
    SELECT 'Category:Pantry staples', 0
    UNION
    SELECT e.member, lv.depth + 1
    FROM lv JOIN e ON e.category = lv.category
    WHERE e.ns = 14 AND lv.depth < (SELECT count(*) + 1 FROM e)
),
d AS (SELECT category, min(depth) AS depth FROM lv GROUP BY category),
c AS (SELECT DISTINCT e.member AS title FROM e JOIN d ON e.category = d.category WHERE e.ns <> 14),
f AS (SELECT title, count(DISTINCT doc_id) AS n_fetches FROM article_dumps GROUP BY title)
SELECT coalesce(c.title, f.title) AS title, c.title IS NOT NULL AS in_crawl, coalesce(f.n_fetches, 0) AS n_fetches
FROM c FULL OUTER JOIN f ON c.title = f.title
