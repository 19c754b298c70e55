WITH baskets AS (
  SELECT DISTINCT l.order_id, l.product_id
  FROM order_lines l JOIN products p ON p.id = l.product_id
  WHERE p.is_active AND NOT p.is_addon
), shared AS (
  SELECT a.product_id, b.product_id AS other_id, count(*) AS orders
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id <> b.product_id
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY orders DESC, other_id) AS rank FROM shared
)
SELECT product_id, rank, other_id, orders,
       orders / (SELECT count(*) FROM baskets b WHERE b.product_id = ranked.product_id) AS share
FROM ranked WHERE rank <= 3
