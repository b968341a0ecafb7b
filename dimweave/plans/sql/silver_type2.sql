-- Silver, Type 2: the state rows that a batch of Bronze adds or changes.
-- The state is every event with the position of the next; the Silver table hides the deletes.
-- Of the state, the statement is given only the events that the batch can reach.
-- In both inputs a hot customer's events are cut into slices, so that no window spans them all.
-- The events at a slice's end belong to the next slice, and are lent only to end a version.
WITH contenders AS (
    SELECT customer_id, __slice_end, sequence_num AS __sequence, NULL AS stored_end,
           struct(operation <=> 'DELETE' AS __deleted,
                  first_name, last_name, email, city, state, false AS is_stored) AS event
    FROM {bronze_batch}
    WHERE customer_id IS NOT NULL AND sequence_num IS NOT NULL
    UNION ALL
    SELECT customer_id, __slice_end, __sequence, __END_AT,
           struct(__deleted, first_name, last_name, email, city, state, true AS is_stored)
    FROM {stored}
),
-- At one position a delete wins, then the greatest attributes, then the stored copy.
counted AS (
    SELECT customer_id, __slice_end, __sequence, max(event) AS event, max(stored_end) AS stored_end
    FROM contenders
    GROUP BY customer_id, __slice_end, __sequence
),
bounded AS (
    SELECT *, lead(__sequence) OVER in_slice AS __END_AT
    FROM counted
    WINDOW in_slice AS (PARTITION BY customer_id, __slice_end ORDER BY __sequence)
)
SELECT customer_id, __sequence, event.*, __END_AT
FROM bounded
WHERE NOT __sequence <=> __slice_end AND NOT (event.is_stored AND stored_end <=> __END_AT)
