-- Gold over a Type 2 dimension: the open versions, without their bounds.
SELECT customer_id, first_name, last_name, email, city, state
FROM {silver}
WHERE __END_AT IS NULL
