WITH hits AS (
  SELECT client, ts, upper(method) AS method, regexp_replace(lower(split_part(path, '?', 1)), '/$', '') AS path,
         ts - lag(ts) OVER (PARTITION BY client ORDER BY ts) AS pause
  FROM access_log
), numbered AS (
  SELECT *, count(*) FILTER (WHERE pause > INTERVAL 30 MINUTE) OVER (PARTITION BY client ORDER BY ts) AS visit FROM hits
)
SELECT client, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS hits,
       count(DISTINCT path) FILTER (WHERE method = 'GET' AND regexp_full_match(path, '/api/products/[^/]+')
                                    AND path NOT IN ('/api/products/addons', '/api/products/facets')) AS products,
       count(*) FILTER (WHERE method = 'POST' AND path = '/api/orders') AS order_attempts
FROM numbered GROUP BY client, visit
