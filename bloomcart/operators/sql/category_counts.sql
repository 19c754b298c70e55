-- Products per category, zero included; products of unknown categories count nowhere.
SELECT c.id, c.slug, c.name, CAST(count(p.id) AS BIGINT) AS product_count
FROM categories c LEFT JOIN products p ON p.category_id = c.id
GROUP BY c.id, c.slug, c.name
