-- Gold over a Type 1 dimension, which holds the current customers and no others.
SELECT customer_id, first_name, last_name, email, city, state
FROM {silver}
