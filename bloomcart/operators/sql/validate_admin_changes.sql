-- Back-office order edits: a known status or a short AWB, and at least one of them.
WITH e AS (SELECT event_id, status, awb, regexp_replace(awb, '^\s+|\s+$', '', 'g') AS t FROM admin_events),
v AS (SELECT *, coalesce((status IS NULL OR status IN ('pending', 'paid', 'processing', 'shipped', 'delivered',
                                                        'cancelled', 'refunded'))
                         AND (awb IS NULL OR length(t) <= 60) AND (status IS NOT NULL OR awb IS NOT NULL), false) AS valid
      FROM e)
SELECT event_id, valid, CASE WHEN valid THEN status END AS status, CASE WHEN valid THEN t END AS awb FROM v
