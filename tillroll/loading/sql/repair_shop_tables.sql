WITH judged_orders AS (
    SELECT *, if(customer_id NOT IN (SELECT customer_id FROM shop_customers), 'unknown_customer', NULL) AS fate
    FROM shop_orders
),
removals (table_name, row_id, action) AS (
    SELECT 'shop_orders', order_id, fate FROM judged_orders
    UNION ALL
    SELECT 'shop_order_items', item_id,
           CASE WHEN o.order_id IS NULL THEN 'unknown_order'
                WHEN fate IS NOT NULL THEN 'order_removed'
                WHEN product_id NOT IN (SELECT product_id FROM shop_products) THEN 'unknown_product' END
    FROM shop_order_items i LEFT JOIN judged_orders o ON i.order_id = o.order_id
    UNION ALL
    SELECT 'shop_returns', return_id,
           CASE WHEN o.order_id IS NULL THEN 'unknown_order'
                WHEN fate IS NOT NULL THEN 'order_removed'
                WHEN row_number() OVER (PARTITION BY r.order_id ORDER BY return_date NULLS LAST, return_id) > 1
                THEN 'extra_return' END
    FROM shop_returns r LEFT JOIN judged_orders o ON r.order_id = o.order_id
),
stored_labels (table_name, row_id, column_name, list_name, old_label) AS (
    SELECT 'shop_customers', customer_id, 'country', 'country', country FROM shop_customers
    UNION ALL SELECT 'shop_customers', customer_id, 'segment', 'segment', segment FROM shop_customers
    UNION ALL SELECT 'shop_products', product_id, 'category', 'category', category FROM shop_products
    UNION ALL SELECT 'shop_orders', order_id, 'status', 'status', status FROM shop_orders
    UNION ALL SELECT 'shop_orders', order_id, 'shipping_country', 'country', shipping_country FROM shop_orders
    UNION ALL SELECT 'shop_returns', return_id, 'reason', 'reason', reason FROM shop_returns
),
documented (list_name, new_label) AS (
    SELECT 'country', unnest(['US', 'UK', 'Canada', 'Germany', 'Australia', 'France', 'Indonesia', 'Singapore'])
    UNION ALL SELECT 'segment', unnest(['retail', 'wholesale', 'enterprise'])
    UNION ALL SELECT 'category', unnest(['Electronics', 'Apparel', 'Home & Garden', 'Sports', 'Books', 'Beauty'])
    UNION ALL SELECT 'status', unnest(['completed', 'cancelled', 'processing'])
    UNION ALL SELECT 'reason', unnest(['Damaged', 'Wrong item', 'Changed mind', 'Not as described'])
),
removed AS (FROM removals WHERE action IS NOT NULL)
SELECT table_name, row_id, column_name, 'relabelled' AS action, old_label, new_label
FROM stored_labels
JOIN documented USING (list_name)
ANTI JOIN removed USING (table_name, row_id)
WHERE old_label <> new_label
  AND translate(trim(old_label, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') = lower(new_label)
UNION ALL
SELECT table_name, row_id, NULL, action, NULL, NULL FROM removed
