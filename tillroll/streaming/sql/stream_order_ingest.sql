SELECT DISTINCT message_id, order_id, status, make_timestamp(epoch_us(received_at))::DATE AS received_day,
       CASE WHEN event_time IS NULL OR order_id IS NULL OR customer_id IS NULL OR order_date IS NULL
                 OR status IS NULL OR shipping_country IS NULL THEN 'missing_value'
            WHEN status NOT IN ('completed', 'cancelled', 'processing') THEN 'unknown_status'
            WHEN received_at > event_time + INTERVAL 48 HOUR THEN 'late'
            ELSE 'on_time' END AS outcome
FROM order_feed
