-- Return policy of every product: explicit flag, perishable category, made-to-order types, else returnable.
SELECT p.id,
       CASE WHEN p.returnable IS NOT NULL THEN p.returnable
            WHEN c.slug = 'florarie' THEN false
            WHEN p.product_type IN ('pachet-1-an', 'pachet-5-ani', 'pachet-18-ani', 'pachet-25-ani', 'pachet-30-ani',
                                    'pachet-50-ani', 'pachet-80-ani', 'pachet-bride', 'set-baloane', 'baby-shower') THEN false
            ELSE true END AS returnable,
       CASE WHEN p.returnable IS NOT NULL THEN 'override'
            WHEN c.slug = 'florarie' THEN 'perishable'
            WHEN p.product_type IN ('pachet-1-an', 'pachet-5-ani', 'pachet-18-ani', 'pachet-25-ani', 'pachet-30-ani',
                                    'pachet-50-ani', 'pachet-80-ani', 'pachet-bride', 'set-baloane', 'baby-shower') THEN 'made_to_order'
            WHEN starts_with(p.product_type, 'folie-') OR p.product_type = 'baloane-latex' THEN 'uninflated'
            ELSE 'unused' END AS reason
FROM products p LEFT JOIN categories c ON c.id = p.category_id
