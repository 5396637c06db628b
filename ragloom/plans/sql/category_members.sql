SELECT DISTINCT category, pos, member, CASE WHEN ns = 14 THEN 'category' ELSE 'page' END AS kind
FROM category_edges
