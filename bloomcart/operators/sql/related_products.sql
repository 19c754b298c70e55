-- For every visible product, the first three other visible products of its category in recommended order.
WITH t AS (SELECT category_id, slug, min(sort_order) AS type_order FROM product_types GROUP BY category_id, slug),
v AS (SELECT p.id, p.category_id,
             row_number() OVER (PARTITION BY p.category_id ORDER BY CASE WHEN p.badge = 'popular' THEN 0 ELSE 1 END,
                                coalesce(t.type_order, 100000), p.sort_order = 0, p.sort_order, p.name, p.id) AS r
      FROM products p LEFT JOIN t ON t.category_id = p.category_id AND t.slug = p.product_type
      WHERE p.is_active AND NOT p.is_addon AND p.category_id IN (SELECT id FROM categories)),
pairs AS (SELECT a.id AS product_id, b.id AS related_id,
                 row_number() OVER (PARTITION BY a.id ORDER BY b.r) AS rank
          FROM v a JOIN v b ON b.category_id = a.category_id AND b.r <= 4 AND b.id <> a.id)
SELECT product_id, related_id, CAST(rank AS INTEGER) AS rank FROM pairs WHERE rank <= 3
