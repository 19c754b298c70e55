-- Every stored order with its lines in line order.
SELECT o.id AS order_id, o.order_number, o.status, o.payment_method, o.total_cents, o.created_at,
       coalesce((SELECT list({'product_id': l.product_id, 'product_name': l.product_name, 'unit_cents': l.unit_cents,
                              'quantity': l.quantity, 'line_cents': l.line_cents} ORDER BY l.id)
                 FROM order_lines l WHERE l.order_id = o.id), []) AS lines
FROM shop_orders o
