-- Silver, Type 1: the state rows that a batch of Bronze changes.
-- The state is each customer's last event, deletes included; the Silver table hides those.
-- Of the state, the statement is given only the rows of the batch's customers and a few others.
WITH contenders AS (
    SELECT customer_id, first_name, last_name, email, city, state,
           sequence_num AS __sequence, operation <=> 'DELETE' AS __deleted, false AS is_stored
    FROM {bronze_batch}
    WHERE customer_id IS NOT NULL AND sequence_num IS NOT NULL
    UNION ALL
    SELECT customer_id, first_name, last_name, email, city, state, __sequence, __deleted, true
    FROM {stored}
),
-- The highest sequence wins, then a delete, then the greatest attributes, then the stored copy.
winners AS (
    SELECT customer_id,
           max(struct(__sequence, __deleted, first_name, last_name, email, city, state, is_stored))
               AS event
    FROM contenders
    GROUP BY customer_id
)
SELECT customer_id, event.* FROM winners WHERE NOT event.is_stored
