-- Six newest visible products of each category.
SELECT category_slug, CAST(rank AS INTEGER) AS rank, id FROM (
  SELECT c.slug AS category_slug, p.id,
         row_number() OVER (PARTITION BY c.slug ORDER BY p.created_at DESC, p.id DESC) AS rank
  FROM products p JOIN categories c ON c.id = p.category_id
  WHERE p.is_active AND NOT p.is_addon) WHERE rank <= 6
