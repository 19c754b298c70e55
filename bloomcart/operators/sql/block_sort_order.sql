-- Flower products: type block base plus alphabetical rank within the type.
WITH f AS (SELECT p.id, p.product_type, p.name FROM products p JOIN categories c ON c.id = p.category_id
           WHERE c.slug = 'florarie' AND NOT p.is_addon),
r AS (SELECT id, CASE product_type WHEN 'buchet' THEN 100 WHEN 'cutie-flori' THEN 300 WHEN 'cos-flori' THEN 400
                                   WHEN 'plante' THEN 500 ELSE 900 END
                 + row_number() OVER (PARTITION BY product_type ORDER BY name, id) AS so FROM f)
SELECT p.id, CAST(coalesce(r.so, p.sort_order) AS INTEGER) AS sort_order FROM products p LEFT JOIN r ON r.id = p.id
