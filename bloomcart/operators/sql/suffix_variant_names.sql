-- Colour suffixes on digit foil balloons that share a name.
SELECT p.id, CASE
  WHEN c.slug = 'baloane' AND p.product_type = 'folie-cifra' AND regexp_full_match(p.name, 'Balon Folie Cifra [0-9]+') THEN
    CASE WHEN ends_with(p.slug, '-roz-auriu') THEN p.name || ' Roz-auriu'
         WHEN ends_with(p.slug, '-auriu') THEN p.name || ' Auriu'
         WHEN ends_with(p.slug, '-argintiu') THEN p.name || ' Argintiu'
         ELSE p.name END
  ELSE p.name END AS name
FROM products p LEFT JOIN categories c ON c.id = p.category_id
