SELECT change_id, return_id, r.order_id, changed_at,
       max(event_time) AS completed_at, count(event_time) > 0 AS matched
FROM staged_returns r LEFT JOIN order_feed m
  ON m.order_id = r.order_id AND status = 'completed'
 AND event_time BETWEEN changed_at - INTERVAL 720 HOUR AND changed_at
GROUP BY ALL
