WITH typed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND signup_date >= '0001'
             THEN try_cast(signup_date AS DATE) END AS signup_date
    )
    FROM staged_customers
),
states AS (
    SELECT customer_id, changed_at, arg_max(country, change_id) AS country, arg_max(segment, change_id) AS segment
    FROM (FROM typed WHERE COLUMNS(*) IS NOT NULL)
    GROUP BY ALL
    UNION ALL
    SELECT customer_id, NULL, country, segment FROM shop_customers
),
openings AS (
    FROM states
    QUALIFY [country, segment] IS DISTINCT FROM
            lag([country, segment]) OVER (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)
)
SELECT customer_id, row_number() OVER history AS version, country, segment,
       changed_at AS valid_from, lead(changed_at) OVER history AS valid_to
FROM openings
WINDOW history AS (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)
