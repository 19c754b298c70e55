-- Digit and letter foil balloons ordered by the digit or letter in the name, then by the colour in the slug.
SELECT p.id, CAST(CASE
  WHEN c.slug = 'baloane' AND p.product_type = 'folie-cifra' AND regexp_full_match(p.name, 'Balon Folie Cifra [0-9]+')
    THEN 2000 + 10 * CAST(regexp_extract(p.name, '([0-9]+)$', 1) AS BIGINT) + colour
  WHEN c.slug = 'baloane' AND p.product_type = 'folie-litera' AND regexp_matches(p.name, 'Litera [A-Za-z]')
    THEN 3000 + 10 * (ascii(upper(regexp_extract(p.name, 'Litera ([A-Za-z])', 1))) - ascii('A')) + colour
  ELSE p.sort_order END AS INTEGER) AS sort_order
FROM (SELECT *, CASE WHEN contains(slug, 'roz-auriu') THEN 3 WHEN contains(slug, 'auriu') THEN 2
                     WHEN contains(slug, 'argintiu') THEN 1 ELSE 4 END AS colour FROM products) p
LEFT JOIN categories c ON c.id = p.category_id
