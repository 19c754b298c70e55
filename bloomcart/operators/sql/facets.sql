-- Sorted distinct vocabularies of the catalog editor.
WITH v AS (
  SELECT DISTINCT 'occasions' AS facet, unnest(occasions) AS value FROM products WHERE NOT is_addon
  UNION SELECT DISTINCT 'colors', unnest(colors) FROM products WHERE NOT is_addon
  UNION SELECT DISTINCT 'badges', badge FROM products WHERE NOT is_addon AND badge IS NOT NULL
  UNION SELECT DISTINCT 'addon_slugs', slug FROM products WHERE is_addon AND is_active)
SELECT facet, value, CAST(row_number() OVER (PARTITION BY facet ORDER BY value) AS INTEGER) AS position
FROM v WHERE value IS NOT NULL
