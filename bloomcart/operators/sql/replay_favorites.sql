-- Favourites: (visitor, product) pairs toggled an odd number of times.
SELECT visitor_id, product_id FROM (SELECT DISTINCT * FROM visitor_events)
WHERE action = 'fav' AND product_id IS NOT NULL
GROUP BY visitor_id, product_id HAVING count(*) % 2 = 1
