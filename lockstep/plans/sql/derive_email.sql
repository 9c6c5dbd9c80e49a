SELECT customer_id,
       concat_ws('@', concat_ws('.', lower(first_name), lower(last_name)), concat_ws('.', lower(last_name), 'com')) AS derived_email
FROM (SELECT DISTINCT customer_id, first_name, last_name FROM customer_source)
