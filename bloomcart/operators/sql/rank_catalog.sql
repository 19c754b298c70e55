-- Position of every visible product in the recommended order.
WITH t AS (SELECT category_id, slug, min(sort_order) AS type_order FROM product_types GROUP BY category_id, slug)
SELECT p.id, row_number() OVER (ORDER BY CASE WHEN p.badge = 'popular' THEN 0 ELSE 1 END,
                                         coalesce(t.type_order, 100000), p.sort_order = 0, p.sort_order, p.name, p.id)
       AS position
FROM products p LEFT JOIN t ON t.category_id = p.category_id AND t.slug = p.product_type
WHERE p.is_active AND NOT p.is_addon
