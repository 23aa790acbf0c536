WITH lists (kind, listed) AS (
    SELECT 'country', unnest(['US', 'UK', 'Canada', 'Germany', 'Australia', 'France', 'Indonesia', 'Singapore'])
    UNION ALL SELECT 'segment', unnest(['retail', 'wholesale', 'enterprise'])
    UNION ALL SELECT 'category', unnest(['Electronics', 'Apparel', 'Home & Garden', 'Sports', 'Books', 'Beauty'])
    UNION ALL SELECT 'status', unnest(['completed', 'cancelled', 'processing'])
    UNION ALL SELECT 'reason', unnest(['Damaged', 'Wrong item', 'Changed mind', 'Not as described'])
),
found (table_name, column_name, kind, label) AS (
    SELECT 'shop_customers', 'country', 'country', country FROM shop_customers
    UNION ALL SELECT 'shop_customers', 'segment', 'segment', segment FROM shop_customers
    UNION ALL SELECT 'shop_products', 'category', 'category', category FROM shop_products
    UNION ALL SELECT 'shop_orders', 'status', 'status', status FROM shop_orders
    UNION ALL SELECT 'shop_orders', 'shipping_country', 'country', shipping_country FROM shop_orders
    UNION ALL SELECT 'shop_returns', 'reason', 'reason', reason FROM shop_returns
)
SELECT table_name, column_name, label, count(*) AS row_count, listed AS suggestion
FROM found LEFT JOIN lists
  ON found.kind = lists.kind
 AND lower(listed) = translate(trim(label, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
WHERE label IS DISTINCT FROM listed
GROUP BY ALL
