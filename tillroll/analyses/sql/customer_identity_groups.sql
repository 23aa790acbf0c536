WITH RECURSIVE sales AS (
    SELECT order_id, customer_id, order_date, shipping_country, sum(quantity * unit_price * 100)::BIGINT AS cents
    FROM shop_orders JOIN shop_order_items USING (order_id)
    WHERE status = 'completed'
    GROUP BY ALL
),
accounts AS (
    SELECT customer_id, country, signup_date,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS mailbox,
           translate(trim(name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS person
    FROM shop_customers
),
links AS (
    SELECT a.customer_id AS here, b.customer_id AS there
    FROM accounts a JOIN accounts b USING (mailbox)
    WHERE contains(mailbox, '@')
    UNION
    SELECT a.customer_id, b.customer_id
    FROM accounts a JOIN accounts b USING (person, country, signup_date)
    WHERE person <> ''
),
reach AS (
    SELECT customer_id, customer_id AS here FROM accounts
    UNION
    SELECT customer_id, there FROM reach JOIN links USING (here)
),
grouped AS (SELECT customer_id, min(here) AS group_id FROM reach GROUP BY ALL),
spend AS (SELECT customer_id, sum(cents) AS worth FROM sales GROUP BY ALL)
SELECT customer_id, group_id, count(*) OVER buyer AS group_size,
       coalesce(sum(worth) OVER buyer, 0) / 100 AS group_revenue
FROM grouped LEFT JOIN spend USING (customer_id)
WINDOW buyer AS (PARTITION BY group_id)
