WITH extracts AS (
    SELECT DISTINCT load_id, customer_id, {'a': first_name, 'b': last_name, 'c': email, 'd': phone_number, 'e': address, 'f': "timestamp"} AS payload
    FROM customer_extracts),
nights AS (SELECT customer_id, unnest(range(min(load_id), 5)) AS night FROM extracts GROUP BY customer_id),
states AS (
    SELECT n.customer_id, n.night, e.load_id IS NULL AS is_deleted,
           last_value(e.payload IGNORE NULLS) OVER (PARTITION BY n.customer_id ORDER BY n.night) AS payload
    FROM nights n LEFT JOIN extracts e ON e.customer_id = n.customer_id AND e.load_id = n.night),
changes AS (
    SELECT *, TIMESTAMPTZ '2024-06-30 02:00:00+00' + to_days(night::INTEGER) AS valid_from, lag(night) OVER w IS NULL AS is_first FROM states
    WINDOW w AS (PARTITION BY customer_id ORDER BY night)
    QUALIFY is_first OR lag(is_deleted) OVER w <> is_deleted OR lag(payload) OVER w IS DISTINCT FROM payload)
SELECT customer_id, payload.a AS first_name, payload.b AS last_name, payload.c AS email, payload.d AS phone_number, payload.e AS address,
       payload.f AS "timestamp", CASE WHEN is_first THEN 'inserted' WHEN is_deleted THEN 'deleted' ELSE 'updated' END AS operation, is_deleted,
       valid_from, lead(valid_from) OVER v AS valid_to, lead(valid_from) OVER v IS NULL AS is_current
FROM changes WINDOW v AS (PARTITION BY customer_id ORDER BY night)
